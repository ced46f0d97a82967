-- needs: fact_store_sales, dim_date
SELECT d.year, d.day_name, d.is_holiday, count(DISTINCT f.sale_date_key) AS sale_days,
       count(*) AS sales_count, CAST(sum(f.net_amount) AS DECIMAL(22, 2)) AS net_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold
FROM fact_store_sales f JOIN dim_date d ON f.sale_date_key = d.date_key
GROUP BY 1, 2, 3
