-- needs: fact_returns, fact_store_sales, dim_product
WITH returned AS (
  SELECT p.brand_name, r.deposit_date_key // 10000 AS year, sum(r.quantity_returned) AS units_returned
  FROM fact_returns r JOIN dim_product p ON r.product_id = p.product_id GROUP BY 1, 2),
sold AS (
  SELECT p.brand_name, f.sale_date_key // 10000 AS year, sum(f.quantity) AS units_sold
  FROM fact_store_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2),
yearly AS (
  SELECT r.year, r.brand_name, CAST(r.units_returned AS BIGINT) AS units_returned,
         CAST(s.units_sold AS BIGINT) AS units_sold,
         CASE WHEN s.units_sold IS NULL OR s.units_sold = 0 THEN NULL
              ELSE CAST(r.units_returned AS DOUBLE) / CAST(s.units_sold AS DOUBLE) * 100 END AS return_rate
  FROM returned r LEFT JOIN sold s ON r.brand_name = s.brand_name AND r.year = s.year
  WHERE r.units_returned > 0)
SELECT CAST(year AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, brand_name, units_returned, units_sold, return_rate
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY units_returned DESC, brand_name) AS rank FROM yearly)
WHERE rank <= 10
