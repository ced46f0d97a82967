-- needs: fact_online_sales
SELECT delivering_store_id,
       make_date(order_date_key // 10000, (order_date_key // 100) % 100, order_date_key % 100) AS order_date,
       count(*) AS orders, CAST(sum(net_amount) AS DECIMAL(22, 2)) AS online_revenue
FROM fact_online_sales GROUP BY 1, 2
