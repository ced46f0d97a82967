-- needs: fact_store_sales, fact_supply, fact_returns, fact_online_sales, dim_product, dim_store, dim_customer, dim_date
WITH refs AS (
  SELECT 'fact_store_sales' AS fact_table, 'product_id' AS column_name, product_id AS key_value,
         product_id IN (SELECT product_id FROM dim_product) AS known FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'store_id', store_id, store_id IN (SELECT store_id FROM dim_store) FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM dim_customer) FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'sale_date_key', sale_date_key, sale_date_key IN (SELECT date_key FROM dim_date) FROM fact_store_sales
  UNION ALL SELECT 'fact_supply', 'product_id', product_id, product_id IN (SELECT product_id FROM dim_product) FROM fact_supply
  UNION ALL SELECT 'fact_supply', 'store_id', store_id, store_id IN (SELECT store_id FROM dim_store) FROM fact_supply
  UNION ALL SELECT 'fact_supply', 'order_date_key', order_date_key, order_date_key IN (SELECT date_key FROM dim_date) FROM fact_supply
  UNION ALL SELECT 'fact_supply', 'receipt_date_key', receipt_date_key, receipt_date_key IN (SELECT date_key FROM dim_date) FROM fact_supply
  UNION ALL SELECT 'fact_returns', 'product_id', product_id, product_id IN (SELECT product_id FROM dim_product) FROM fact_returns
  UNION ALL SELECT 'fact_returns', 'store_id', store_id, store_id IN (SELECT store_id FROM dim_store) FROM fact_returns
  UNION ALL SELECT 'fact_returns', 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM dim_customer) FROM fact_returns
  UNION ALL SELECT 'fact_returns', 'deposit_date_key', deposit_date_key, deposit_date_key IN (SELECT date_key FROM dim_date) FROM fact_returns
  UNION ALL SELECT 'fact_returns', 'resolution_date_key', resolution_date_key, resolution_date_key IN (SELECT date_key FROM dim_date) FROM fact_returns
  UNION ALL SELECT 'fact_online_sales', 'product_id', product_id, product_id IN (SELECT product_id FROM dim_product) FROM fact_online_sales
  UNION ALL SELECT 'fact_online_sales', 'delivering_store_id', delivering_store_id, delivering_store_id IN (SELECT store_id FROM dim_store) FROM fact_online_sales
  UNION ALL SELECT 'fact_online_sales', 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM dim_customer) FROM fact_online_sales
  UNION ALL SELECT 'fact_online_sales', 'order_date_key', order_date_key, order_date_key IN (SELECT date_key FROM dim_date) FROM fact_online_sales)
SELECT fact_table, column_name, CAST(key_value AS BIGINT) AS key_value, count(*) AS rows
FROM refs WHERE key_value IS NOT NULL AND NOT known
GROUP BY 1, 2, 3
