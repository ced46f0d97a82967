-- needs: fact_store_sales
SELECT store_id,
       CAST(date_trunc('week', make_date(sale_date_key // 10000, (sale_date_key // 100) % 100, sale_date_key % 100)) AS DATE) AS week_start,
       count(DISTINCT sale_line_id) AS sales_count,
       CAST(sum(net_amount) AS DECIMAL(22, 2)) AS net_revenue,
       CAST(sum(net_amount) AS DOUBLE) / count(DISTINCT sale_line_id) AS average_basket
FROM fact_store_sales GROUP BY 1, 2
