-- needs: fact_store_sales
WITH rfm AS (
  SELECT customer_id,
         CAST(DATE '2027-01-01' - make_date(max(sale_date_key) // 10000, (max(sale_date_key) // 100) % 100, max(sale_date_key) % 100) AS INTEGER) AS recency_days,
         count(DISTINCT sale_date_key) AS active_days,
         CAST(sum(net_amount) AS DECIMAL(22, 2)) AS net_spend
  FROM fact_store_sales WHERE customer_id IS NOT NULL AND customer_id <> 1
  GROUP BY customer_id)
SELECT customer_id, recency_days, active_days, net_spend,
       concat_ws('-', CASE WHEN recency_days <= 90 THEN 'recent' ELSE 'lapsed' END,
                 CASE WHEN active_days >= 5 THEN 'frequent' ELSE 'occasional' END,
                 CASE WHEN net_spend >= 1000 THEN 'high' ELSE 'low' END) AS segment
FROM rfm
