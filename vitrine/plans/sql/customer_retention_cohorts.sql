-- needs: fact_store_sales
WITH bought AS (
  SELECT customer_id, make_date(sale_date_key // 10000, sale_date_key // 100 % 100, 1) AS month_start, net_amount
  FROM fact_store_sales WHERE customer_id <> 1),
firsts AS (SELECT customer_id, min(month_start) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month_start) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS buyers, count(DISTINCT customer_id) * 100.0 / cohort_size AS retention_pct,
       sum(net_amount) AS net_revenue
FROM bought JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_start, cohort_size
