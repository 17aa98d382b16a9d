-- Units per product over open lines.
SELECT product_id, sum(quantity)::DECIMAL(18,3) AS units_sold
FROM ol WHERE product_id IS NOT NULL GROUP BY product_id
