-- needs: fact_returns
SELECT return_line_id, product_id, store_id, customer_id, deposit_date_key, resolution_date_key,
       quantity_returned, repair_cost, resolution_status
FROM fact_returns
