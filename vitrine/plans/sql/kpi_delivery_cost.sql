-- needs: fact_online_sales
SELECT make_date(order_date_key // 10000, (order_date_key // 100) % 100, 1) AS month_start,
       count(*) AS orders, avg(CAST(delivery_fee AS DOUBLE)) AS avg_delivery_fee
FROM fact_online_sales GROUP BY 1
