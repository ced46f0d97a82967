-- Every distinct sale line with its amounts before narrowing, with or without a receipt.
line_amounts AS (
  SELECT id AS sale_line_id,
         CAST(quantity AS DECIMAL(38, 2)) * unit_price AS net_w,
         round(CAST(quantity AS DECIMAL(38, 2)) * unit_price * CAST(0.18 AS DECIMAL(3, 2)), 2) AS vat_w,
         CAST(quantity AS DECIMAL(38, 2)) * unit_cost AS cost_w
  FROM (SELECT DISTINCT * FROM receipt_lines)
)
