-- needs: fact_store_sales
SELECT CAST(sale_date_key // 100 AS INTEGER) AS sale_month, count(*) AS rows,
       min(sale_date_key) AS first_date_key, max(sale_date_key) AS last_date_key
FROM fact_store_sales GROUP BY 1
