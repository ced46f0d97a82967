-- needs: fact_returns, dim_store
SELECT s.country_name, make_date(r.deposit_date_key // 10000, (r.deposit_date_key // 100) % 100, 1) AS month_start,
       count(*) AS returns, CAST(sum(r.repair_cost) AS DECIMAL(20, 2)) AS repair_cost
FROM fact_returns r JOIN dim_store s ON r.store_id = s.store_id GROUP BY 1, 2
