-- needs: store_daily
SELECT * FROM store_daily ORDER BY store_id, sale_date_key LIMIT 10
