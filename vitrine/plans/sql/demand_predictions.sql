-- needs: demand
SELECT store_id, sale_date_key, units_sold, prediction FROM demand_scored
