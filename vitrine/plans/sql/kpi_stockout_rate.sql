WITH kept AS (
  SELECT * FROM (
    SELECT *, CAST(taken_at AS DATE) AS count_date,
           row_number() OVER (PARTITION BY store_id, product_id, CAST(taken_at AS DATE)
                              ORDER BY taken_at DESC, reading_id DESC) AS rn
    FROM stock_levels)
  WHERE rn = 1)
SELECT store_id, count_date,
       count(*) FILTER (WHERE is_active) AS active_products,
       count(*) FILTER (WHERE is_active AND on_hand <= alert_threshold) AS low_products,
       CASE WHEN count(*) FILTER (WHERE is_active) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE is_active AND on_hand <= alert_threshold) AS DOUBLE)
                 / count(*) FILTER (WHERE is_active) * 100 END AS stockout_rate
FROM kept GROUP BY store_id, count_date
