SELECT ticket_code,
       row_number() OVER (ORDER BY deposited_at, ticket_code) AS return_line_id,
       year(deposited_at) * 10000 + month(deposited_at) * 100 + day(deposited_at) AS deposit_date_key
FROM (SELECT DISTINCT ticket_code, deposited_at FROM aftersales_returns)
