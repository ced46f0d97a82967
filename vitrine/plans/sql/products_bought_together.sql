-- needs: fact_store_sales
SELECT p.product_a, p.product_b, receipts_together, a.n AS receipts_a, b.n AS receipts_b,
       CAST(receipts_together AS DOUBLE) * (SELECT count(DISTINCT receipt_id) FROM (SELECT DISTINCT l.receipt_id, f.product_id FROM fact_store_sales f
            JOIN (SELECT DISTINCT id, receipt_id FROM receipt_lines) l ON l.id = f.sale_line_id WHERE f.quantity > 0)) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS receipts_together
      FROM (SELECT DISTINCT l.receipt_id, f.product_id FROM fact_store_sales f
            JOIN (SELECT DISTINCT id, receipt_id FROM receipt_lines) l ON l.id = f.sale_line_id WHERE f.quantity > 0) x JOIN (SELECT DISTINCT l.receipt_id, f.product_id FROM fact_store_sales f
            JOIN (SELECT DISTINCT id, receipt_id FROM receipt_lines) l ON l.id = f.sale_line_id WHERE f.quantity > 0) y ON x.receipt_id = y.receipt_id AND x.product_id < y.product_id GROUP BY ALL) p
JOIN (SELECT product_id, count(*) AS n FROM (SELECT DISTINCT l.receipt_id, f.product_id FROM fact_store_sales f
            JOIN (SELECT DISTINCT id, receipt_id FROM receipt_lines) l ON l.id = f.sale_line_id WHERE f.quantity > 0) GROUP BY ALL) a ON a.product_id = p.product_a
JOIN (SELECT product_id, count(*) AS n FROM (SELECT DISTINCT l.receipt_id, f.product_id FROM fact_store_sales f
            JOIN (SELECT DISTINCT id, receipt_id FROM receipt_lines) l ON l.id = f.sale_line_id WHERE f.quantity > 0) GROUP BY ALL) b ON b.product_id = p.product_b
