-- needs: fact_returns, dim_store
SELECT s.country_name, make_date(r.deposit_date_key // 10000, (r.deposit_date_key // 100) % 100, 1) AS month_start,
       translate(upper(regexp_replace(trim(r.resolution_status), '\s+', ' ', 'g')),
                 'ÀÂÄÇÉÈÊËÎÏÔÖÙÛÜ', 'AAACEEEEIIOOUUU') AS outcome,
       count(*) AS cases, CAST(sum(r.quantity_returned) AS BIGINT) AS units,
       CAST(sum(r.repair_cost) AS DECIMAL(20, 2)) AS repair_cost,
       avg(make_date(r.resolution_date_key // 10000, (r.resolution_date_key // 100) % 100, r.resolution_date_key % 100)
           - make_date(r.deposit_date_key // 10000, (r.deposit_date_key // 100) % 100, r.deposit_date_key % 100)) AS avg_resolution_days
FROM fact_returns r JOIN dim_store s ON r.store_id = s.store_id
GROUP BY 1, 2, 3
