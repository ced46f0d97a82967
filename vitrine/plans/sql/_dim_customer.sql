dim_customer AS (
  SELECT cu.id AS customer_id, cu.name AS full_name, cu.email, c.name AS city_name, k.name AS country_name
  FROM customers cu
  JOIN places c ON c.place_id = cu.city_id AND c.kind = 'city'
  JOIN places k ON k.place_id = c.parent_id AND k.kind = 'country'
)
