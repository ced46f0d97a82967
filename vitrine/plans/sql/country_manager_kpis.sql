-- needs: fact_store_sales, fact_returns, fact_online_sales, dim_store
WITH sales AS (SELECT make_date(sale_date_key // 10000, sale_date_key // 100 % 100, 1) AS month_start, count(*) AS sales_count, sum(net_amount) AS net_revenue,
                 CAST(sum(quantity) AS BIGINT) AS units_sold, sum(gross_margin) AS gross_margin
          FROM fact_store_sales WHERE store_id IN (SELECT store_id FROM dim_store WHERE country_code = (SELECT country_code FROM dim_store WHERE store_id = 1)) GROUP BY ALL),
back AS (SELECT make_date(deposit_date_key // 10000, deposit_date_key // 100 % 100, 1) AS month_start, sum(quantity_returned) AS units_returned, sum(repair_cost) AS repair_cost
         FROM fact_returns WHERE store_id IN (SELECT store_id FROM dim_store WHERE country_code = (SELECT country_code FROM dim_store WHERE store_id = 1)) GROUP BY ALL),
web AS (SELECT make_date(order_date_key // 10000, order_date_key // 100 % 100, 1) AS month_start, count(*) AS online_orders FROM fact_online_sales WHERE delivering_store_id IN (SELECT store_id FROM dim_store WHERE country_code = (SELECT country_code FROM dim_store WHERE store_id = 1)) GROUP BY ALL)
SELECT m.month_start, coalesce(s.sales_count, 0) AS sales_count, coalesce(s.net_revenue, 0) AS net_revenue,
       coalesce(s.units_sold, 0) AS units_sold, CAST(s.net_revenue AS DOUBLE) / s.sales_count AS average_basket,
       CAST(s.net_revenue - p.net_revenue AS DOUBLE) / nullif(CAST(p.net_revenue AS DOUBLE), 0) * 100 AS growth_pct,
       CASE WHEN s.gross_margin IS NULL THEN NULL WHEN s.net_revenue > 0
            THEN CAST(s.gross_margin AS DOUBLE) / CAST(s.net_revenue AS DOUBLE) * 100 ELSE 0 END AS margin_rate,
       coalesce(b.units_returned, 0) * 100.0 / nullif(s.units_sold, 0) AS return_rate, b.repair_cost, coalesce(w.online_orders, 0) AS online_orders
FROM (SELECT month_start FROM sales UNION SELECT month_start FROM back UNION SELECT month_start FROM web) m
LEFT JOIN sales s USING (month_start) LEFT JOIN back b USING (month_start) LEFT JOIN web w USING (month_start)
LEFT JOIN sales p ON p.month_start + INTERVAL 1 MONTH = m.month_start
