-- needs: store_daily
demand_rows AS (
  SELECT store_id, sale_date_key, previous_units, units_sold,
         (store_id * 7919 + sale_date_key) % 5 = 0 AS is_test
  FROM (SELECT store_id, sale_date_key, units_sold,
               lag(units_sold) OVER (PARTITION BY store_id ORDER BY sale_date_key) AS previous_units
        FROM store_daily)
  WHERE previous_units IS NOT NULL
),
demand_fit AS (
  SELECT *, avg_y - coef_store * avg_s - coef_previous * avg_p AS intercept
  FROM (SELECT (vpp * csy - csp * cpy) / (vss * vpp - csp * csp) AS coef_store,
               (vss * cpy - csp * csy) / (vss * vpp - csp * csp) AS coef_previous,
               avg_s, avg_p, avg_y, train_rows
        FROM (SELECT var_pop(CAST(store_id AS DOUBLE)) AS vss, var_pop(CAST(previous_units AS DOUBLE)) AS vpp,
                     covar_pop(CAST(store_id AS DOUBLE), CAST(previous_units AS DOUBLE)) AS csp,
                     covar_pop(CAST(store_id AS DOUBLE), CAST(units_sold AS DOUBLE)) AS csy,
                     covar_pop(CAST(previous_units AS DOUBLE), CAST(units_sold AS DOUBLE)) AS cpy,
                     avg(CAST(store_id AS DOUBLE)) AS avg_s, avg(CAST(previous_units AS DOUBLE)) AS avg_p,
                     avg(CAST(units_sold AS DOUBLE)) AS avg_y, count(*) AS train_rows
              FROM demand_rows WHERE NOT is_test))
  WHERE train_rows >= 10
),
demand_scored AS (
  SELECT r.store_id, r.sale_date_key, r.units_sold,
         f.intercept + f.coef_store * r.store_id + f.coef_previous * r.previous_units AS prediction
  FROM demand_rows r, demand_fit f
  WHERE r.is_test
)
