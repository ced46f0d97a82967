SELECT 'stores' AS table_name, CAST(id AS VARCHAR) AS key_value, count(*) AS copies FROM stores GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'products', CAST(id AS VARCHAR), count(*) FROM products GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'customers', CAST(id AS VARCHAR), count(*) FROM customers GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'receipts', CAST(id AS VARCHAR), count(*) FROM receipts GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'receipt_lines', CAST(id AS VARCHAR), count(*) FROM receipt_lines GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'purchase_orders', CAST(id AS VARCHAR), count(*) FROM purchase_orders GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'purchase_lines', CAST(id AS VARCHAR), count(*) FROM purchase_lines GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'web_orders', CAST(event_id AS VARCHAR), count(*) FROM web_orders GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'aftersales_returns', ticket_code, count(*) FROM aftersales_returns GROUP BY ticket_code HAVING count(*) > 1
UNION ALL SELECT 'stock_levels', CAST(reading_id AS VARCHAR), count(*) FROM stock_levels GROUP BY reading_id HAVING count(*) > 1
