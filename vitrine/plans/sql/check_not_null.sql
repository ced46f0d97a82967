-- needs: fact_store_sales, fact_supply, fact_returns, fact_online_sales, dim_product, dim_store, dim_customer, dim_date
WITH counts AS (
  SELECT 'dim_date' AS table_name, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL) AS null_rows FROM dim_date
  UNION ALL SELECT 'dim_date', 'full_date', count(*) FILTER (WHERE full_date IS NULL) FROM dim_date
  UNION ALL SELECT 'dim_date', 'year', count(*) FILTER (WHERE year IS NULL) FROM dim_date
  UNION ALL SELECT 'dim_date', 'quarter', count(*) FILTER (WHERE quarter IS NULL) FROM dim_date
  UNION ALL SELECT 'dim_date', 'month', count(*) FILTER (WHERE month IS NULL) FROM dim_date
  UNION ALL SELECT 'dim_date', 'month_name', count(*) FILTER (WHERE month_name IS NULL) FROM dim_date
  UNION ALL SELECT 'dim_date', 'iso_week', count(*) FILTER (WHERE iso_week IS NULL) FROM dim_date
  UNION ALL SELECT 'dim_date', 'day_name', count(*) FILTER (WHERE day_name IS NULL) FROM dim_date
  UNION ALL SELECT 'dim_product', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM dim_product
  UNION ALL SELECT 'dim_product', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM dim_product
  UNION ALL SELECT 'dim_product', 'list_price', count(*) FILTER (WHERE list_price IS NULL) FROM dim_product
  UNION ALL SELECT 'dim_store', 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM dim_store
  UNION ALL SELECT 'dim_store', 'store_name', count(*) FILTER (WHERE store_name IS NULL) FROM dim_store
  UNION ALL SELECT 'dim_store', 'city_name', count(*) FILTER (WHERE city_name IS NULL) FROM dim_store
  UNION ALL SELECT 'dim_store', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM dim_store
  UNION ALL SELECT 'dim_store', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM dim_store
  UNION ALL SELECT 'dim_customer', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM dim_customer
  UNION ALL SELECT 'fact_store_sales', 'sale_line_id', count(*) FILTER (WHERE sale_line_id IS NULL) FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'sale_date_key', count(*) FILTER (WHERE sale_date_key IS NULL) FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'net_amount', count(*) FILTER (WHERE net_amount IS NULL) FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'vat_amount', count(*) FILTER (WHERE vat_amount IS NULL) FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'gross_amount', count(*) FILTER (WHERE gross_amount IS NULL) FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'cost_amount', count(*) FILTER (WHERE cost_amount IS NULL) FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'gross_margin', count(*) FILTER (WHERE gross_margin IS NULL) FROM fact_store_sales
  UNION ALL SELECT 'fact_store_sales', 'payment_method', count(*) FILTER (WHERE payment_method IS NULL) FROM fact_store_sales
  UNION ALL SELECT 'fact_supply', 'order_line_id', count(*) FILTER (WHERE order_line_id IS NULL) FROM fact_supply
  UNION ALL SELECT 'fact_supply', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM fact_supply
  UNION ALL SELECT 'fact_supply', 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM fact_supply
  UNION ALL SELECT 'fact_supply', 'order_date_key', count(*) FILTER (WHERE order_date_key IS NULL) FROM fact_supply
  UNION ALL SELECT 'fact_supply', 'quantity_ordered', count(*) FILTER (WHERE quantity_ordered IS NULL) FROM fact_supply
  UNION ALL SELECT 'fact_supply', 'unit_cost', count(*) FILTER (WHERE unit_cost IS NULL) FROM fact_supply
  UNION ALL SELECT 'fact_supply', 'order_status', count(*) FILTER (WHERE order_status IS NULL) FROM fact_supply
  UNION ALL SELECT 'fact_returns', 'return_line_id', count(*) FILTER (WHERE return_line_id IS NULL) FROM fact_returns
  UNION ALL SELECT 'fact_returns', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM fact_returns
  UNION ALL SELECT 'fact_returns', 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM fact_returns
  UNION ALL SELECT 'fact_returns', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM fact_returns
  UNION ALL SELECT 'fact_returns', 'deposit_date_key', count(*) FILTER (WHERE deposit_date_key IS NULL) FROM fact_returns
  UNION ALL SELECT 'fact_returns', 'quantity_returned', count(*) FILTER (WHERE quantity_returned IS NULL) FROM fact_returns
  UNION ALL SELECT 'fact_returns', 'resolution_status', count(*) FILTER (WHERE resolution_status IS NULL) FROM fact_returns
  UNION ALL SELECT 'fact_online_sales', 'online_order_id', count(*) FILTER (WHERE online_order_id IS NULL) FROM fact_online_sales
  UNION ALL SELECT 'fact_online_sales', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM fact_online_sales
  UNION ALL SELECT 'fact_online_sales', 'delivering_store_id', count(*) FILTER (WHERE delivering_store_id IS NULL) FROM fact_online_sales
  UNION ALL SELECT 'fact_online_sales', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM fact_online_sales
  UNION ALL SELECT 'fact_online_sales', 'order_date_key', count(*) FILTER (WHERE order_date_key IS NULL) FROM fact_online_sales
  UNION ALL SELECT 'fact_online_sales', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM fact_online_sales
  UNION ALL SELECT 'fact_online_sales', 'net_amount', count(*) FILTER (WHERE net_amount IS NULL) FROM fact_online_sales
  UNION ALL SELECT 'fact_online_sales', 'delivery_fee', count(*) FILTER (WHERE delivery_fee IS NULL) FROM fact_online_sales
  UNION ALL SELECT 'fact_online_sales', 'delivery_status', count(*) FILTER (WHERE delivery_status IS NULL) FROM fact_online_sales)
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows FROM counts WHERE null_rows > 0
