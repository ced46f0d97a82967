dim_store AS (
  SELECT s.id AS store_id, s.name AS store_name, s.address, c.name AS city_name,
         k.name AS country_name, k.code AS country_code,
         s.id IN (SELECT center_id FROM purchase_orders WHERE center_id IS NOT NULL) AS is_distribution_center
  FROM stores s
  JOIN places c ON c.place_id = s.city_id AND c.kind = 'city'
  JOIN places k ON k.place_id = c.parent_id AND k.kind = 'country'
)
