-- needs: fact_supply
SELECT order_line_id, receipt_date_key,
       CASE WHEN lead_time_days = -1 THEN NULL ELSE lead_time_days END AS lead_time_days
FROM fact_supply
