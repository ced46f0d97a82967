-- needs: fact_store_sales, dim_store
SELECT c.country_name, c.city_name, c.month_start, c.net_revenue,
       CAST((c.net_revenue - p.net_revenue) * 100 AS DOUBLE) / nullif(CAST(p.net_revenue AS DOUBLE), 0) AS growth_pct
FROM (SELECT country_name, city_name, make_date(sale_date_key // 10000, sale_date_key // 100 % 100, 1) AS month_start,
             sum(net_amount) AS net_revenue
      FROM fact_store_sales JOIN dim_store USING (store_id) GROUP BY ALL) c
LEFT JOIN (SELECT country_name, city_name, make_date(sale_date_key // 10000, sale_date_key // 100 % 100, 1) AS month_start,
                  sum(net_amount) AS net_revenue
           FROM fact_store_sales JOIN dim_store USING (store_id) GROUP BY ALL) p
  ON p.country_name = c.country_name AND p.city_name = c.city_name
 AND p.month_start + INTERVAL 1 MONTH = c.month_start
