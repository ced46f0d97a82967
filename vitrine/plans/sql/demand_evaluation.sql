-- needs: demand
SELECT f.train_rows, count(*) AS test_rows,
       avg((s.units_sold - s.prediction) * (s.units_sold - s.prediction)) AS mse,
       1 - sum((s.units_sold - s.prediction) * (s.units_sold - s.prediction))
           / (var_pop(CAST(s.units_sold AS DOUBLE)) * count(*)) AS r2
FROM demand_scored s, demand_fit f
GROUP BY f.train_rows
