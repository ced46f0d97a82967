-- needs: fact_online_sales
SELECT make_date(order_date_key // 10000, (order_date_key // 100) % 100, order_date_key % 100) AS order_date,
       count(DISTINCT online_order_id) AS online_orders
FROM fact_online_sales GROUP BY 1
