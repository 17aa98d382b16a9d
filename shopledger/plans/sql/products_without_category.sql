-- Keyed products whose category id is blank or unknown.
SELECT product_id, product_name, category_id FROM cp
WHERE product_id IS NOT NULL
  AND (category_id IS NULL OR category_id NOT IN (SELECT category_id FROM ccat WHERE category_id IS NOT NULL))
