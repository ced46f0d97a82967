dim_date AS (
  SELECT year(d) * 10000 + month(d) * 100 + day(d) AS date_key, d AS full_date,
         year(d) AS year, quarter(d) AS quarter, month(d) AS month,
         CASE month(d) WHEN 1 THEN 'Janvier' WHEN 2 THEN 'Février' WHEN 3 THEN 'Mars'
           WHEN 4 THEN 'Avril' WHEN 5 THEN 'Mai' WHEN 6 THEN 'Juin' WHEN 7 THEN 'Juillet'
           WHEN 8 THEN 'Août' WHEN 9 THEN 'Septembre' WHEN 10 THEN 'Octobre'
           WHEN 11 THEN 'Novembre' WHEN 12 THEN 'Décembre' END AS month_name,
         weekofyear(d) AS iso_week,
         CASE isodow(d) WHEN 1 THEN 'Lundi' WHEN 2 THEN 'Mardi' WHEN 3 THEN 'Mercredi'
           WHEN 4 THEN 'Jeudi' WHEN 5 THEN 'Vendredi' WHEN 6 THEN 'Samedi'
           WHEN 7 THEN 'Dimanche' END AS day_name,
         (month(d) = 1 AND day(d) = 1) OR (month(d) = 5 AND day(d) = 1)
           OR (month(d) = 12 AND day(d) = 25) AS is_holiday
  FROM (SELECT CAST(range AS DATE) AS d
        FROM range(DATE '2011-01-01', DATE '2028-01-01', INTERVAL 1 DAY))
)
