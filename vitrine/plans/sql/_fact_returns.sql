fact_returns AS (
  SELECT row_number() OVER (ORDER BY deposited_at, ticket_code) AS return_line_id,
         ticket_code, product_id, store_id, customer_id,
         year(deposited_at) * 10000 + month(deposited_at) * 100 + day(deposited_at) AS deposit_date_key,
         year(resolved_at) * 10000 + month(resolved_at) * 100 + day(resolved_at) AS resolution_date_key,
         CAST(coalesce(quantity, 1) AS INTEGER) AS quantity_returned, repair_cost,
         status AS resolution_status
  FROM (SELECT DISTINCT ticket_code, product_id, store_id, customer_id, deposited_at,
               resolved_at, quantity, repair_cost, status
        FROM aftersales_returns)
)
