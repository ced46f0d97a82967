-- needs: fact_store_sales
WITH sold AS (
  SELECT f.sale_line_id, f.store_id, f.product_id, r.created_at
  FROM fact_store_sales f
  JOIN (SELECT DISTINCT id, receipt_id FROM receipt_lines) l ON l.id = f.sale_line_id
  JOIN (SELECT DISTINCT id, created_at FROM receipts) r ON r.id = l.receipt_id
),
known AS (
  SELECT s.sale_line_id, s.created_at, k.*,
         row_number() OVER (PARTITION BY s.sale_line_id ORDER BY k.taken_at DESC, k.reading_id DESC) AS nth
  FROM sold s
  JOIN stock_levels k ON k.store_id = s.store_id AND k.product_id = s.product_id AND k.taken_at <= s.created_at
)
SELECT s.sale_line_id, k.reading_id, k.on_hand,
       CAST(date_diff('day', CAST(k.taken_at AS DATE), CAST(k.created_at AS DATE)) AS INTEGER) AS count_age_days,
       CASE WHEN k.reading_id IS NOT NULL THEN coalesce(k.is_active AND k.on_hand <= k.alert_threshold, false) END AS low_stock
FROM sold s
LEFT JOIN (SELECT * FROM known WHERE nth = 1) k ON k.sale_line_id = s.sale_line_id
