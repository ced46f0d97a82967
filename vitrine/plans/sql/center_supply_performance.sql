-- needs: fact_supply
SELECT center_id, make_date(order_date_key // 10000, (order_date_key // 100) % 100, 1) AS month_start,
       count(*) AS lines, avg(lead_time_days) AS avg_lead_time_days,
       CASE WHEN sum(quantity_ordered) = 0 THEN NULL
            ELSE CAST(sum(coalesce(quantity_received, 0)) AS DOUBLE) / CAST(sum(quantity_ordered) AS DOUBLE) * 100 END AS fill_rate
FROM fact_supply WHERE center_id IS NOT NULL GROUP BY 1, 2
