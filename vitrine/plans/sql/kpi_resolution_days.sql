-- needs: fact_returns
SELECT store_id, make_date(deposit_date_key // 10000, (deposit_date_key // 100) % 100, 1) AS month_start,
       count(resolution_date_key) AS resolved,
       avg(make_date(resolution_date_key // 10000, (resolution_date_key // 100) % 100, resolution_date_key % 100)
           - make_date(deposit_date_key // 10000, (deposit_date_key // 100) % 100, deposit_date_key % 100)) AS avg_resolution_days
FROM fact_returns GROUP BY 1, 2
