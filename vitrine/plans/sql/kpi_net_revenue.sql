-- needs: fact_store_sales, dim_store
SELECT s.country_name, make_date(f.sale_date_key // 10000, (f.sale_date_key // 100) % 100, f.sale_date_key % 100) AS sale_date,
       CAST(sum(f.net_amount) AS DECIMAL(22, 2)) AS net_revenue
FROM fact_store_sales f JOIN dim_store s ON f.store_id = s.store_id GROUP BY 1, 2
