-- needs: fact_store_sales, dim_product
SELECT p.category_name, make_date(f.sale_date_key // 10000, (f.sale_date_key // 100) % 100, 1) AS month_start,
       CAST(sum(f.net_amount) AS DECIMAL(22, 2)) AS net_revenue,
       CAST(sum(f.gross_margin) AS DECIMAL(22, 2)) AS gross_margin,
       CASE WHEN sum(f.gross_margin) IS NULL THEN NULL
            WHEN sum(f.net_amount) > 0
              THEN CAST(sum(f.gross_margin) AS DOUBLE) / CAST(sum(f.net_amount) AS DOUBLE) * 100
            ELSE 0.0 END AS margin_rate
FROM fact_store_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2
