-- needs: fact_store_sales, dim_product
SELECT CAST(date_trunc('week', make_date(f.sale_date_key // 10000, (f.sale_date_key // 100) % 100, f.sale_date_key % 100)) AS DATE) AS week_start,
       p.category_name,
       count(*) AS sales_count, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
       CAST(sum(f.net_amount) AS DECIMAL(22, 2)) AS net_revenue,
       CAST(sum(f.vat_amount) AS DECIMAL(22, 2)) AS vat_collected,
       CAST(sum(f.cost_amount) AS DECIMAL(22, 2)) AS purchase_cost,
       CAST(sum(f.gross_margin) AS DECIMAL(22, 2)) AS gross_margin,
       CAST(sum(f.net_amount) AS DOUBLE) / count(*) AS average_basket,
       CASE WHEN sum(f.gross_margin) IS NULL THEN NULL
            WHEN sum(f.net_amount) > 0
              THEN CAST(sum(f.gross_margin) AS DOUBLE) / CAST(sum(f.net_amount) AS DOUBLE) * 100
            ELSE 0.0 END AS margin_rate
FROM fact_store_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 1, 2
