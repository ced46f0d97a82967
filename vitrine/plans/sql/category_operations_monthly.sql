-- needs: fact_supply, fact_returns, fact_online_sales, dim_product
WITH supply AS (
  SELECT category_name, make_date(order_date_key // 10000, order_date_key // 100 % 100, 1) AS month_start, count(*) AS order_lines, avg(lead_time_days) AS avg_lead_time_days,
         sum(coalesce(quantity_received, 0)) * 100.0 / nullif(sum(quantity_ordered), 0) AS fill_rate
  FROM fact_supply JOIN dim_product USING (product_id) GROUP BY ALL),
back AS (
  SELECT category_name, make_date(deposit_date_key // 10000, deposit_date_key // 100 % 100, 1) AS month_start, count(*) AS returns, sum(repair_cost) AS repair_cost,
         avg(datediff('day', strptime(CAST(deposit_date_key AS VARCHAR), '%Y%m%d'),
                      strptime(CAST(resolution_date_key AS VARCHAR), '%Y%m%d'))) AS avg_resolution_days
  FROM fact_returns JOIN dim_product USING (product_id) GROUP BY ALL),
web AS (
  SELECT category_name, make_date(order_date_key // 10000, order_date_key // 100 % 100, 1) AS month_start, count(*) AS online_orders, sum(net_amount) AS online_revenue,
         avg(CAST(delivery_fee AS DOUBLE)) AS avg_delivery_fee
  FROM fact_online_sales JOIN dim_product USING (product_id) GROUP BY ALL)
SELECT category_name, month_start, coalesce(order_lines, 0) AS order_lines, avg_lead_time_days, fill_rate,
       coalesce(returns, 0) AS returns, repair_cost, avg_resolution_days,
       coalesce(online_orders, 0) AS online_orders, online_revenue, avg_delivery_fee
FROM (SELECT category_name, month_start FROM supply UNION SELECT category_name, month_start FROM back
      UNION SELECT category_name, month_start FROM web)
LEFT JOIN supply USING (category_name, month_start) LEFT JOIN back USING (category_name, month_start)
LEFT JOIN web USING (category_name, month_start)
