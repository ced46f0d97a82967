fact_online_sales AS (
  SELECT w.order_id AS online_order_id, w.product_id, w.delivering_store_id, w.customer_id,
         year(f.first_time) * 10000 + month(f.first_time) * 100 + day(f.first_time) AS order_date_key,
         w.quantity, w.net_amount, w.delivery_fee, w.delivery_status
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM web_orders) w
  JOIN (SELECT order_id, min(event_time) AS first_time FROM web_orders GROUP BY order_id) f
    ON f.order_id = w.order_id
  WHERE w.rn = 1
)
