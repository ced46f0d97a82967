-- needs: fact_store_sales, dim_store
WITH totals AS (
  SELECT s.country_name, CAST(f.sale_date_key // 10000 AS INTEGER) AS sale_year, f.product_id,
         CAST(sum(f.net_amount) AS DECIMAL(22, 2)) AS net_revenue, CAST(sum(f.quantity) AS BIGINT) AS units_sold
  FROM fact_store_sales f JOIN dim_store s ON f.store_id = s.store_id GROUP BY 1, 2, 3)
SELECT country_name, sale_year, CAST(rank AS INTEGER) AS rank, product_id, net_revenue, units_sold
FROM (SELECT *, row_number() OVER (PARTITION BY country_name, sale_year ORDER BY net_revenue DESC, product_id) AS rank
      FROM totals)
WHERE rank <= 10
