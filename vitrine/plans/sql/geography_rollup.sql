-- needs: fact_store_sales, dim_store
WITH base AS (
  SELECT CAST(f.sale_date_key // 10000 AS INTEGER) AS sale_year, s.country_name, s.city_name, f.store_id,
         f.net_amount, f.quantity
  FROM fact_store_sales f JOIN dim_store s ON f.store_id = s.store_id)
SELECT sale_year, 'store' AS level, country_name, city_name, store_id,
       CAST(sum(net_amount) AS DECIMAL(22, 2)) AS net_revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM base GROUP BY sale_year, country_name, city_name, store_id
UNION ALL
SELECT sale_year, 'city', country_name, city_name, NULL,
       CAST(sum(net_amount) AS DECIMAL(22, 2)), CAST(sum(quantity) AS BIGINT)
FROM base GROUP BY sale_year, country_name, city_name
UNION ALL
SELECT sale_year, 'country', country_name, NULL, NULL,
       CAST(sum(net_amount) AS DECIMAL(22, 2)), CAST(sum(quantity) AS BIGINT)
FROM base GROUP BY sale_year, country_name
UNION ALL
SELECT sale_year, 'group', NULL, NULL, NULL,
       CAST(sum(net_amount) AS DECIMAL(22, 2)), CAST(sum(quantity) AS BIGINT)
FROM base GROUP BY sale_year
