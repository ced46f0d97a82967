dim_product AS (
  SELECT p.id AS product_id, p.name AS product_name, p.barcode, c.name AS category_name,
         b.name AS brand_name, p.list_price
  FROM products p
  JOIN product_refs b ON b.ref_id = p.brand_id AND b.kind = 'brand'
  JOIN product_refs c ON c.ref_id = p.category_id AND c.kind = 'category'
)
