-- needs: fact_store_sales, dim_store
store_daily AS (
  SELECT f.store_id, s.store_name, s.city_name, s.country_name, f.sale_date_key,
         count(*) AS sales_count,
         CAST(sum(f.net_amount) AS DECIMAL(22, 2)) AS net_revenue,
         CAST(sum(f.gross_margin) AS DECIMAL(22, 2)) AS gross_margin,
         CAST(sum(f.quantity) AS BIGINT) AS units_sold,
         CASE WHEN sum(f.gross_margin) IS NULL THEN NULL
              WHEN sum(f.net_amount) > 0
                THEN CAST(sum(f.gross_margin) AS DOUBLE) / CAST(sum(f.net_amount) AS DOUBLE) * 100
              ELSE 0.0 END AS margin_rate
  FROM fact_store_sales f JOIN dim_store s ON f.store_id = s.store_id
  GROUP BY f.store_id, s.store_name, s.city_name, s.country_name, f.sale_date_key
)
