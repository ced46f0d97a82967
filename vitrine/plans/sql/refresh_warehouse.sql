-- needs: fact_store_sales, fact_supply, fact_returns, fact_online_sales, dim_product, dim_store, dim_customer, dim_date, store_daily
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'fact_store_sales', count(*) FROM fact_store_sales
UNION ALL SELECT 'fact_supply', count(*) FROM fact_supply
UNION ALL SELECT 'fact_returns', count(*) FROM fact_returns
UNION ALL SELECT 'fact_online_sales', count(*) FROM fact_online_sales
UNION ALL SELECT 'store_daily', count(*) FROM store_daily
