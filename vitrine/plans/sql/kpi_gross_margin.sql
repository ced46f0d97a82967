-- needs: fact_store_sales
SELECT store_id, make_date(sale_date_key // 10000, (sale_date_key // 100) % 100, 1) AS month_start,
       CAST(sum(gross_margin) AS DECIMAL(22, 2)) AS gross_margin
FROM fact_store_sales GROUP BY 1, 2
