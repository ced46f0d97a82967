-- needs: fact_store_sales, fact_online_sales
WITH store_side AS (
  SELECT store_id,
         CAST(date_trunc('week', make_date(sale_date_key // 10000, (sale_date_key // 100) % 100, sale_date_key % 100)) AS DATE) AS week_start,
         count(*) AS sales_count, CAST(sum(net_amount) AS DECIMAL(22, 2)) AS net_revenue,
         CAST(sum(quantity) AS BIGINT) AS units_sold,
         CAST(sum(net_amount) AS DOUBLE) / count(*) AS average_basket
  FROM fact_store_sales GROUP BY 1, 2),
web_side AS (
  SELECT delivering_store_id AS store_id,
         CAST(date_trunc('week', make_date(order_date_key // 10000, (order_date_key // 100) % 100, order_date_key % 100)) AS DATE) AS week_start,
         sum(net_amount) AS online_revenue
  FROM fact_online_sales GROUP BY 1, 2)
SELECT coalesce(a.store_id, w.store_id) AS store_id, coalesce(a.week_start, w.week_start) AS week_start,
       a.sales_count, a.net_revenue, a.units_sold, a.average_basket,
       CAST(coalesce(w.online_revenue, 0) AS DECIMAL(22, 2)) AS online_revenue
FROM store_side a FULL JOIN web_side w ON a.store_id = w.store_id AND a.week_start = w.week_start
