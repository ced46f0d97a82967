-- needs: fact_supply
SELECT store_id, make_date(order_date_key // 10000, (order_date_key // 100) % 100, 1) AS month_start,
       CAST(sum(quantity_ordered) AS BIGINT) AS ordered,
       CAST(sum(coalesce(quantity_received, 0)) AS BIGINT) AS received,
       CASE WHEN sum(quantity_ordered) = 0 THEN NULL
            ELSE CAST(sum(coalesce(quantity_received, 0)) AS DOUBLE) / CAST(sum(quantity_ordered) AS DOUBLE) * 100 END AS fill_rate
FROM fact_supply GROUP BY 1, 2
