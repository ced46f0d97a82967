-- needs: line_amounts, fact_store_sales, fact_supply, dim_product, dim_store, dim_customer
SELECT 'dim_product' AS table_name, 'product_name' AS column_name, product_id AS key_value, 'too_long' AS issue FROM dim_product WHERE length(product_name) > 150
UNION ALL SELECT 'dim_product', 'barcode', product_id, 'too_long' FROM dim_product WHERE length(barcode) > 50
UNION ALL SELECT 'dim_product', 'category_name', product_id, 'too_long' FROM dim_product WHERE length(category_name) > 200
UNION ALL SELECT 'dim_product', 'brand_name', product_id, 'too_long' FROM dim_product WHERE length(brand_name) > 100
UNION ALL SELECT 'dim_store', 'store_name', store_id, 'too_long' FROM dim_store WHERE length(store_name) > 150
UNION ALL SELECT 'dim_store', 'city_name', store_id, 'too_long' FROM dim_store WHERE length(city_name) > 100
UNION ALL SELECT 'dim_store', 'country_name', store_id, 'too_long' FROM dim_store WHERE length(country_name) > 100
UNION ALL SELECT 'dim_store', 'country_code', store_id, 'too_long' FROM dim_store WHERE length(country_code) > 2
UNION ALL SELECT 'dim_customer', 'full_name', customer_id, 'too_long' FROM dim_customer WHERE length(full_name) > 200
UNION ALL SELECT 'dim_customer', 'email', customer_id, 'too_long' FROM dim_customer WHERE length(email) > 254
UNION ALL SELECT 'dim_customer', 'city_name', customer_id, 'too_long' FROM dim_customer WHERE length(city_name) > 100
UNION ALL SELECT 'dim_customer', 'country_name', customer_id, 'too_long' FROM dim_customer WHERE length(country_name) > 100
UNION ALL SELECT 'fact_store_sales', 'payment_method', sale_line_id, 'too_long' FROM fact_store_sales WHERE length(payment_method) > 20
UNION ALL SELECT 'fact_supply', 'order_status', order_line_id, 'too_long' FROM fact_supply WHERE length(order_status) > 20
UNION ALL SELECT 'fact_store_sales', 'net_amount', sale_line_id, 'overflow' FROM line_amounts WHERE abs(net_w) >= 10000000000
UNION ALL SELECT 'fact_store_sales', 'gross_amount', sale_line_id, 'overflow' FROM line_amounts WHERE abs(net_w + vat_w) >= 10000000000
UNION ALL SELECT 'fact_store_sales', 'cost_amount', sale_line_id, 'overflow' FROM line_amounts WHERE abs(cost_w) >= 10000000000
