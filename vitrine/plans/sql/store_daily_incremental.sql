-- needs: store_daily
SELECT d.* FROM store_daily d
WHERE (d.store_id, d.sale_date_key) IN (
  SELECT store_id, year(created_at) * 10000 + month(created_at) * 100 + day(created_at)
  FROM receipts WHERE updated_at >= TIMESTAMP '2026-12-01 00:00:00')
