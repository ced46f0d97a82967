-- needs: fact_store_sales
SELECT customer_id,
       make_date(max(sale_date_key) // 10000, (max(sale_date_key) // 100) % 100, max(sale_date_key) % 100) AS last_sale_date,
       CAST(DATE '2027-01-01' - make_date(max(sale_date_key) // 10000, (max(sale_date_key) // 100) % 100, max(sale_date_key) % 100) AS INTEGER) AS recency_days,
       count(DISTINCT sale_date_key) AS active_days,
       CAST(sum(net_amount) AS DECIMAL(22, 2)) AS net_spend
FROM fact_store_sales WHERE customer_id IS NOT NULL AND customer_id <> 1
GROUP BY customer_id
