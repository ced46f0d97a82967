-- needs: priced_lines, dim_store
WITH kept AS (
  SELECT * FROM priced_lines
  WHERE abs(net_w) < 10000000000 AND abs(vat_w) < 10000000000
    AND abs(net_w + vat_w) < 10000000000
    AND coalesce(abs(cost_w) < 10000000000, true)
    AND coalesce(abs(net_w - cost_w) < 10000000000, true)),
per_receipt AS (
  SELECT store_id, receipt_id, sale_date_key, count(*) AS lines, sum(CAST(net_w AS DECIMAL(12, 2))) AS value
  FROM kept GROUP BY 1, 2, 3)
SELECT store_id, make_date(sale_date_key // 10000, (sale_date_key // 100) % 100, 1) AS month_start,
       count(*) AS receipts, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(lines) AS DOUBLE) / count(*) AS lines_per_receipt,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_receipt_value
FROM per_receipt WHERE store_id IN (SELECT store_id FROM dim_store)
GROUP BY 1, 2
