-- needs: fact_store_sales, dim_customer
WITH per_customer AS (
  SELECT c.country_name, f.customer_id, count(DISTINCT f.sale_date_key) AS days, sum(f.net_amount) AS spend
  FROM fact_store_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
  GROUP BY 1, 2)
SELECT country_name, count(*) AS buyers,
       CAST(count(*) FILTER (WHERE days >= 2) AS DOUBLE) / count(*) * 100 AS repeat_buyer_pct,
       CAST(sum(spend) AS DOUBLE) / count(*) AS revenue_per_buyer
FROM per_customer GROUP BY 1
