SELECT center_id, count(DISTINCT id) AS orders
FROM purchase_orders WHERE center_id IS NOT NULL GROUP BY center_id
