-- needs: fact_store_sales, fact_returns, fact_online_sales
WITH sales AS (SELECT make_date(sale_date_key // 10000, sale_date_key // 100 % 100, 1) AS month_start, count(*) AS sales_count, sum(net_amount) AS net_revenue,
                 CAST(sum(quantity) AS BIGINT) AS units_sold, sum(gross_margin) AS gross_margin
          FROM fact_store_sales WHERE store_id = 1 GROUP BY ALL),
back AS (SELECT make_date(deposit_date_key // 10000, deposit_date_key // 100 % 100, 1) AS month_start, sum(quantity_returned) AS units_returned, sum(repair_cost) AS repair_cost
         FROM fact_returns WHERE store_id = 1 GROUP BY ALL),
web AS (SELECT make_date(order_date_key // 10000, order_date_key // 100 % 100, 1) AS month_start, count(*) AS online_orders FROM fact_online_sales WHERE delivering_store_id = 1 GROUP BY ALL),
stock AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, count(*) FILTER (is_active) AS active,
                 count(*) FILTER (is_active AND on_hand <= alert_threshold) AS low
          FROM (SELECT CAST(taken_at AS DATE) AS day, product_id, is_active, on_hand, alert_threshold
                FROM stock_levels WHERE store_id = 1
                QUALIFY row_number() OVER (PARTITION BY CAST(taken_at AS DATE), product_id ORDER BY taken_at DESC, reading_id DESC) = 1)
          GROUP BY ALL)
SELECT m.month_start, coalesce(s.sales_count, 0) AS sales_count, coalesce(s.net_revenue, 0) AS net_revenue,
       coalesce(s.units_sold, 0) AS units_sold, CAST(s.net_revenue AS DOUBLE) / s.sales_count AS average_basket, c.low * 100.0 / nullif(c.active, 0) AS stockout_rate,
       coalesce(b.units_returned, 0) * 100.0 / nullif(s.units_sold, 0) AS return_rate, coalesce(w.online_orders, 0) AS online_orders
FROM (SELECT month_start FROM sales UNION SELECT month_start FROM back UNION SELECT month_start FROM web UNION SELECT month_start FROM stock) m
LEFT JOIN sales s USING (month_start) LEFT JOIN back b USING (month_start) LEFT JOIN web w USING (month_start)
LEFT JOIN stock c USING (month_start)
