-- needs: fact_online_sales
SELECT delivering_store_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month_start, count(*) AS orders,
       count(*) FILTER (NOT cancelled AND delivered_at IS NOT NULL) AS delivered,
       count(*) FILTER (cancelled) AS cancelled,
       count(*) FILTER (NOT cancelled AND delivered_at IS NULL) AS in_progress,
       avg(epoch_us(delivered_at - ordered_at) / 3.6e9) FILTER (NOT cancelled) AS avg_delivery_hours
FROM fact_online_sales
JOIN (SELECT order_id, min(event_time) AS ordered_at, min(event_time) FILTER (lower(delivery_status) = 'livree') AS delivered_at,
             count(*) FILTER (lower(delivery_status) = 'annulee') > 0 AS cancelled
      FROM web_orders GROUP BY ALL) e ON e.order_id = online_order_id
GROUP BY ALL
