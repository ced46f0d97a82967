WITH counted AS (
  SELECT *, CAST(taken_at AS DATE) AS count_date FROM stock_levels),
last_day AS (
  SELECT store_id, max(count_date) AS count_date FROM counted GROUP BY store_id),
kept AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.store_id, c.product_id
                                 ORDER BY c.taken_at DESC, c.reading_id DESC) AS rn
  FROM counted c JOIN last_day d ON c.store_id = d.store_id AND c.count_date = d.count_date)
SELECT store_id, product_id, count_date, on_hand, alert_threshold
FROM kept WHERE rn = 1 AND is_active AND on_hand <= alert_threshold
