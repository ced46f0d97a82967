-- needs: fact_store_sales
SELECT sale_line_id, product_id, store_id, customer_id, sale_date_key, quantity, net_amount,
       vat_amount, gross_amount, payment_method
FROM fact_store_sales
