-- needs: fact_store_sales, fact_returns
SELECT product_id, month_start, CAST(coalesce(r.units_returned, 0) AS BIGINT) AS units_returned,
       CAST(s.units_sold AS BIGINT) AS units_sold,
       coalesce(r.units_returned, 0) * 100.0 / nullif(s.units_sold, 0) AS return_rate
FROM (SELECT product_id, make_date(deposit_date_key // 10000, deposit_date_key // 100 % 100, 1) AS month_start,
             sum(quantity_returned) AS units_returned FROM fact_returns GROUP BY ALL) r
FULL JOIN (SELECT product_id, make_date(sale_date_key // 10000, sale_date_key // 100 % 100, 1) AS month_start,
                  sum(quantity) AS units_sold FROM fact_store_sales GROUP BY ALL) s USING (product_id, month_start)
