-- needs: fact_store_sales, fact_online_sales
SELECT 'boutique' AS channel, store_id, sale_date_key AS date_key, count(*) AS lines,
       CAST(sum(net_amount) AS DECIMAL(22, 2)) AS net_revenue
FROM fact_store_sales GROUP BY store_id, sale_date_key
UNION ALL
SELECT 'en_ligne', delivering_store_id, order_date_key, count(*), CAST(sum(net_amount) AS DECIMAL(22, 2))
FROM fact_online_sales GROUP BY delivering_store_id, order_date_key
