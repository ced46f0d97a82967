-- needs: demand
SELECT store_id, sale_date_key, previous_units, units_sold FROM demand_rows
