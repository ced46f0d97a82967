-- needs: dim_product, dim_store, dim_customer
WITH lines AS (
  SELECT l.*, r.id AS header_id, r.store_id, r.customer_id,
         CAST(l.quantity AS DECIMAL(38, 2)) * l.unit_price AS net_w,
         CAST(l.quantity AS DECIMAL(38, 2)) * l.unit_cost AS cost_w
  FROM (SELECT DISTINCT * FROM receipt_lines) l
  LEFT JOIN (SELECT DISTINCT * FROM receipts) r ON l.receipt_id = r.id),
flagged AS (
  SELECT id, header_id IS NULL AS no_receipt,
         product_id NOT IN (SELECT product_id FROM dim_product) AS unknown_product,
         header_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store) AS unknown_store,
         header_id IS NOT NULL AND customer_id IS NOT NULL
           AND customer_id NOT IN (SELECT customer_id FROM dim_customer) AS unknown_customer,
         header_id IS NOT NULL AND customer_id IS NULL AS missing_customer,
         unit_cost IS NULL AS missing_cost,
         abs(net_w) >= 10000000000 OR abs(net_w + round(net_w * CAST(0.18 AS DECIMAL(3, 2)), 2)) >= 10000000000
           OR coalesce(abs(cost_w) >= 10000000000, false)
           OR coalesce(abs(net_w - cost_w) >= 10000000000, false) AS overflow
  FROM lines)
SELECT id AS sale_line_id, 'no_receipt' AS reason FROM flagged WHERE no_receipt
UNION ALL SELECT id, 'unknown_product' FROM flagged WHERE unknown_product
UNION ALL SELECT id, 'unknown_store' FROM flagged WHERE unknown_store
UNION ALL SELECT id, 'unknown_customer' FROM flagged WHERE unknown_customer
UNION ALL SELECT id, 'missing_customer' FROM flagged WHERE missing_customer
UNION ALL SELECT id, 'missing_cost' FROM flagged WHERE missing_cost
UNION ALL SELECT id, 'overflow' FROM flagged WHERE overflow
