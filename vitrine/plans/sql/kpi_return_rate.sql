-- needs: fact_returns, fact_store_sales, dim_product
WITH returned AS (
  SELECT p.brand_name, make_date(r.deposit_date_key // 10000, (r.deposit_date_key // 100) % 100, 1) AS month_start,
         sum(r.quantity_returned) AS units_returned
  FROM fact_returns r JOIN dim_product p ON r.product_id = p.product_id GROUP BY 1, 2),
sold AS (
  SELECT p.brand_name, make_date(f.sale_date_key // 10000, (f.sale_date_key // 100) % 100, 1) AS month_start,
         sum(f.quantity) AS units_sold
  FROM fact_store_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2)
SELECT coalesce(r.brand_name, s.brand_name) AS brand_name, coalesce(r.month_start, s.month_start) AS month_start,
       CAST(coalesce(r.units_returned, 0) AS BIGINT) AS units_returned,
       CAST(s.units_sold AS BIGINT) AS units_sold,
       CASE WHEN s.units_sold IS NULL OR s.units_sold = 0 THEN NULL
            ELSE CAST(coalesce(r.units_returned, 0) AS DOUBLE) / CAST(s.units_sold AS DOUBLE) * 100 END AS return_rate
FROM returned r FULL JOIN sold s ON r.brand_name = s.brand_name AND r.month_start = s.month_start
