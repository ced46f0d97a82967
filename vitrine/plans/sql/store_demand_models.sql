-- needs: demand
WITH fitted AS (
  SELECT store_id, count(*) AS n, min(previous_units) AS low, max(previous_units) AS high,
         avg(CAST(previous_units AS DOUBLE)) AS x, avg(CAST(units_sold AS DOUBLE)) AS y,
         covar_pop(CAST(previous_units AS DOUBLE), CAST(units_sold AS DOUBLE)) AS xy, var_pop(CAST(previous_units AS DOUBLE)) AS xx
  FROM demand_rows WHERE NOT is_test GROUP BY store_id
),
models AS (
  SELECT store_id, y - xy / xx * x AS intercept, xy / xx AS coef_previous FROM fitted WHERE n >= 10 AND low < high
)
SELECT r.store_id, count(*) FILTER (WHERE NOT r.is_test) AS train_rows, count(*) FILTER (WHERE r.is_test) AS test_rows,
       max(m.intercept) AS intercept, max(m.coef_previous) AS coef_previous,
       avg(power(r.units_sold - (m.intercept + m.coef_previous * r.previous_units), 2)) FILTER (WHERE r.is_test) AS store_mse,
       avg(power(r.units_sold - s.prediction, 2)) FILTER (WHERE r.is_test) AS shared_mse
FROM demand_rows r
LEFT JOIN models m ON m.store_id = r.store_id
LEFT JOIN demand_scored s ON s.store_id = r.store_id AND s.sale_date_key = r.sale_date_key
GROUP BY r.store_id
