-- Facts summed per month and category name.
, pc AS (
    SELECT p.product_id, c.category_name FROM cp p LEFT JOIN ccat c ON p.category_id = c.category_id
    WHERE p.product_id IS NOT NULL
)
SELECT strftime(k.sold_at, '%Y-%m') AS month, pc.category_name, sum(l.quantity)::DECIMAL(20,3) AS units,
    sum(round(l.quantity * l.unit_price, 2))::DECIMAL(20,2) AS revenue,
    sum(round((l.unit_price - l.unit_cost) * l.quantity, 2))::DECIMAL(20,2) AS gross_profit
FROM cs k JOIN cl l ON k.sale_id = l.sale_id LEFT JOIN pc ON l.product_id = pc.product_id
WHERE k.sale_id IS NOT NULL AND l.product_id IS NOT NULL
GROUP BY 1, 2
