-- needs: fact_store_sales, fact_online_sales, fact_supply
WITH counts AS (
  SELECT * FROM (SELECT store_id, product_id, CAST(taken_at AS DATE) AS count_date, on_hand, alert_threshold, is_active
                 FROM stock_levels
                 QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY taken_at DESC, reading_id DESC) = 1)
  WHERE is_active),
moves AS (
  SELECT store_id, product_id, sale_date_key AS k, quantity AS sold, 0 AS received, 0 AS ordered FROM fact_store_sales
  UNION ALL
  SELECT delivering_store_id, product_id, order_date_key, quantity, 0, 0 FROM fact_online_sales
  WHERE online_order_id NOT IN (SELECT order_id FROM web_orders WHERE lower(delivery_status) = 'annulee')
  UNION ALL
  SELECT store_id, product_id, receipt_date_key, 0, quantity_received,
         CASE WHEN lower(order_status) = 'en_attente' THEN quantity_ordered ELSE 0 END FROM fact_supply),
sums AS (
  SELECT c.store_id, c.product_id, c.count_date, c.on_hand, c.alert_threshold,
         CAST(coalesce(sum(m.sold) FILTER (m.k > year(count_date) * 10000 + month(count_date) * 100 + day(count_date)), 0) AS BIGINT) AS sold_since,
         CAST(coalesce(sum(m.received) FILTER (m.k > year(count_date) * 10000 + month(count_date) * 100 + day(count_date)), 0) AS BIGINT) AS received_since,
         CAST(coalesce(sum(m.ordered), 0) AS BIGINT) AS on_order
  FROM counts c LEFT JOIN moves m USING (store_id, product_id) GROUP BY ALL)
SELECT store_id, product_id, count_date, on_hand, sold_since, received_since,
       on_hand + received_since - sold_since AS expected_stock, on_order,
       greatest(0, coalesce(alert_threshold + 1 - (on_hand + received_since - sold_since) - on_order, 0)) AS to_order
FROM sums
