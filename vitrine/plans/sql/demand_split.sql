-- needs: demand
SELECT store_id, sale_date_key, is_test FROM demand_rows
