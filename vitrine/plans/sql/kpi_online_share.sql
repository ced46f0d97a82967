-- needs: fact_store_sales, fact_online_sales, dim_store
WITH store_side AS (
  SELECT s.country_name, make_date(f.sale_date_key // 10000, (f.sale_date_key // 100) % 100, 1) AS month_start,
         sum(f.net_amount) AS revenue
  FROM fact_store_sales f JOIN dim_store s ON f.store_id = s.store_id GROUP BY 1, 2),
web_side AS (
  SELECT s.country_name, make_date(o.order_date_key // 10000, (o.order_date_key // 100) % 100, 1) AS month_start,
         sum(o.net_amount) AS revenue
  FROM fact_online_sales o JOIN dim_store s ON o.delivering_store_id = s.store_id GROUP BY 1, 2)
SELECT coalesce(a.country_name, w.country_name) AS country_name, coalesce(a.month_start, w.month_start) AS month_start,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(22, 2)) AS store_revenue,
       CAST(coalesce(w.revenue, 0) AS DECIMAL(22, 2)) AS web_revenue,
       CASE WHEN coalesce(w.revenue, 0) + coalesce(a.revenue, 0) = 0 THEN NULL
            ELSE CAST(coalesce(w.revenue, 0) AS DOUBLE) / CAST(coalesce(w.revenue, 0) + coalesce(a.revenue, 0) AS DOUBLE) * 100 END AS online_share
FROM store_side a FULL JOIN web_side w ON a.country_name = w.country_name AND a.month_start = w.month_start
