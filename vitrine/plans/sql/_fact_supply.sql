fact_supply AS (
  SELECT l.id AS order_line_id, l.product_id, o.store_id, o.center_id,
         year(o.created_at) * 10000 + month(o.created_at) * 100 + day(o.created_at) AS order_date_key,
         year(o.updated_at) * 10000 + month(o.updated_at) * 100 + day(o.updated_at) AS receipt_date_key,
         l.quantity AS quantity_ordered, l.quantity_received, l.unit_cost,
         CAST(floor((epoch_us(o.updated_at) - epoch_us(o.created_at)) / 86400000000.0) AS INTEGER) AS lead_time_days,
         o.status AS order_status
  FROM (SELECT DISTINCT * FROM purchase_lines) l
  JOIN (SELECT DISTINCT * FROM purchase_orders) o ON l.order_id = o.id
)
