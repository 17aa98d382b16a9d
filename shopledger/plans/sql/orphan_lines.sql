-- Lines with no header in either tier, or no product.
SELECT tier, line_id, sale_id, product_id, 'no_sale' AS reason FROM cl
WHERE sale_id IS NULL OR sale_id NOT IN (SELECT sale_id FROM cs WHERE sale_id IS NOT NULL)
UNION ALL
SELECT tier, line_id, sale_id, product_id, 'no_product' AS reason FROM cl
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM cp WHERE product_id IS NOT NULL)
