-- Sale lines joined to their receipt with amounts before narrowing.
priced_lines AS (
  SELECT l.id AS sale_line_id, l.receipt_id, l.product_id, l.unit_cost, r.store_id, r.customer_id,
         year(r.created_at) * 10000 + month(r.created_at) * 100 + day(r.created_at) AS sale_date_key,
         l.quantity, r.payment_method,
         CAST(l.quantity AS DECIMAL(38, 2)) * l.unit_price AS net_w,
         round(CAST(l.quantity AS DECIMAL(38, 2)) * l.unit_price * CAST(0.18 AS DECIMAL(3, 2)), 2) AS vat_w,
         CAST(l.quantity AS DECIMAL(38, 2)) * l.unit_cost AS cost_w
  FROM (SELECT DISTINCT * FROM receipt_lines) l
  JOIN (SELECT DISTINCT * FROM receipts) r ON l.receipt_id = r.id
)
