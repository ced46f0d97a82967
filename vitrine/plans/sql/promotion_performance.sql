-- needs: fact_store_sales, dim_product
SELECT p.category_name, make_date(f.sale_date_key // 10000, f.sale_date_key // 100 % 100, 1) AS month_start, l.unit_price < p.list_price AS discounted,
       count(*) AS sales_count, CAST(sum(f.quantity) AS BIGINT) AS units_sold, sum(f.net_amount) AS net_revenue,
       sum(CASE WHEN l.unit_price < p.list_price THEN f.quantity * (p.list_price - l.unit_price) ELSE 0 END) AS discount_given,
       CASE WHEN count(f.gross_margin) = 0 THEN NULL WHEN sum(f.net_amount) > 0
            THEN CAST(sum(f.gross_margin) AS DOUBLE) / CAST(sum(f.net_amount) AS DOUBLE) * 100 ELSE 0 END AS margin_rate
FROM fact_store_sales f
JOIN (SELECT DISTINCT id, unit_price FROM receipt_lines) l ON l.id = f.sale_line_id
JOIN dim_product p ON p.product_id = f.product_id
GROUP BY ALL
