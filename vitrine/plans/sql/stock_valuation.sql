WITH counted AS (
  SELECT *, CAST(taken_at AS DATE) AS count_date FROM stock_levels),
last_day AS (
  SELECT store_id, max(count_date) AS count_date FROM counted GROUP BY store_id),
kept AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.store_id, c.product_id
                                 ORDER BY c.taken_at DESC, c.reading_id DESC) AS rn
  FROM counted c JOIN last_day d ON c.store_id = d.store_id AND c.count_date = d.count_date)
SELECT k.store_id, k.count_date, count(*) AS active_products,
       CAST(sum(greatest(k.on_hand, 0)) AS BIGINT) AS units_on_hand,
       CAST(sum(greatest(k.on_hand, 0) * p.list_price) AS DECIMAL(22, 2)) AS stock_value
FROM kept k LEFT JOIN (SELECT DISTINCT id, list_price FROM products) p ON p.id = k.product_id
WHERE k.rn = 1 AND k.is_active
GROUP BY 1, 2
