SELECT order_id AS online_order_id, delivery_status, net_amount, event_time AS last_event_time, events
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn,
             count(DISTINCT event_id) OVER (PARTITION BY order_id) AS events
      FROM web_orders)
WHERE rn = 1
