-- needs: fact_supply
SELECT store_id,
       CAST(date_trunc('week', make_date(order_date_key // 10000, (order_date_key // 100) % 100, order_date_key % 100)) AS DATE) AS week_start,
       count(DISTINCT order_line_id) AS order_lines
FROM fact_supply GROUP BY 1, 2
