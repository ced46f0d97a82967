-- needs: fact_supply
SELECT order_line_id, product_id, store_id, order_date_key, receipt_date_key, quantity_ordered,
       quantity_received, unit_cost, lead_time_days, order_status
FROM fact_supply
