-- needs: store_daily
SELECT store_id, store_name, city_name, country_name, sale_date_key, sales_count, net_revenue, units_sold
FROM store_daily WHERE store_id = 1
