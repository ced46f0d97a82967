-- needs: fact_store_sales, dim_store
WITH monthly AS (
  SELECT s.country_name, make_date(f.sale_date_key // 10000, (f.sale_date_key // 100) % 100, 1) AS month_start,
         CAST(sum(f.net_amount) AS DECIMAL(22, 2)) AS net_revenue
  FROM fact_store_sales f JOIN dim_store s ON f.store_id = s.store_id GROUP BY 1, 2)
SELECT m.country_name, m.month_start, m.net_revenue,
       CASE WHEN p.net_revenue IS NULL OR p.net_revenue = 0 THEN NULL
            ELSE CAST(m.net_revenue - p.net_revenue AS DOUBLE) / CAST(p.net_revenue AS DOUBLE) * 100 END AS growth_pct
FROM monthly m LEFT JOIN monthly p
  ON p.country_name = m.country_name AND p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
