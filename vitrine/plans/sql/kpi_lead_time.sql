-- needs: fact_supply
SELECT store_id, make_date(order_date_key // 10000, (order_date_key // 100) % 100, 1) AS month_start,
       count(*) AS lines, avg(lead_time_days) AS avg_lead_time_days
FROM fact_supply GROUP BY 1, 2
