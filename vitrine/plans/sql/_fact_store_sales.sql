-- needs: priced_lines
fact_store_sales AS (
  SELECT sale_line_id, product_id, store_id, customer_id, sale_date_key, quantity,
         TRY_CAST(net_w AS DECIMAL(12, 2)) AS net_amount,
         TRY_CAST(vat_w AS DECIMAL(12, 2)) AS vat_amount,
         TRY_CAST(net_w + vat_w AS DECIMAL(12, 2)) AS gross_amount,
         TRY_CAST(cost_w AS DECIMAL(12, 2)) AS cost_amount,
         TRY_CAST(net_w - cost_w AS DECIMAL(12, 2)) AS gross_margin,
         payment_method
  FROM priced_lines
  WHERE abs(net_w) < 10000000000 AND abs(vat_w) < 10000000000
    AND abs(net_w + vat_w) < 10000000000
    AND coalesce(abs(cost_w) < 10000000000, true)
    AND coalesce(abs(net_w - cost_w) < 10000000000, true)
)
