-- needs: store_daily
SELECT d.* FROM store_daily d
JOIN dim_store s ON s.store_id = d.store_id
WHERE s.country_code = (SELECT country_code FROM dim_store WHERE store_id = 1)
