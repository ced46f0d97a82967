-- needs: fact_store_sales
SELECT store_id, make_date(sale_date_key // 10000, (sale_date_key // 100) % 100, sale_date_key % 100) AS sale_date,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM fact_store_sales GROUP BY 1, 2
