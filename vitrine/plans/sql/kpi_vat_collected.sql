-- needs: fact_store_sales, dim_store
SELECT s.country_name, make_date(f.sale_date_key // 10000, (f.sale_date_key // 100) % 100, 1) AS month_start,
       CAST(sum(f.vat_amount) AS DECIMAL(22, 2)) AS vat_collected
FROM fact_store_sales f JOIN dim_store s ON f.store_id = s.store_id GROUP BY 1, 2
