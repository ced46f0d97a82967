-- needs: fact_store_sales, dim_store
WITH labelled AS (
  SELECT s.country_name, make_date(f.sale_date_key // 10000, (f.sale_date_key // 100) % 100, 1) AS month_start,
         CASE WHEN f.payment_method IS NULL THEN NULL
              ELSE CASE translate(upper(regexp_replace(trim(f.payment_method), '\s+', ' ', 'g')),
                                  'ÀÂÄÇÉÈÊËÎÏÔÖÙÛÜ', 'AAACEEEEIIOOUUU')
                     WHEN 'ESPECES' THEN 'Espèces' WHEN 'CARTE BANCAIRE' THEN 'Carte bancaire'
                     WHEN 'CB' THEN 'Carte bancaire' WHEN 'MOBILE MONEY' THEN 'Mobile Money'
                     WHEN 'VIREMENT' THEN 'Virement' ELSE 'Autre' END END AS payment_method,
         f.net_amount
  FROM fact_store_sales f JOIN dim_store s ON f.store_id = s.store_id),
mix AS (
  SELECT country_name, month_start, payment_method, count(*) AS lines,
         CAST(sum(net_amount) AS DECIMAL(22, 2)) AS net_revenue
  FROM labelled GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sum(net_revenue) OVER (PARTITION BY country_name, month_start) = 0 THEN NULL
               ELSE CAST(net_revenue AS DOUBLE)
                    / CAST(sum(net_revenue) OVER (PARTITION BY country_name, month_start) AS DOUBLE) * 100 END
         AS revenue_share_pct
FROM mix
