-- Facts sold at or below a positive cost.
, f AS (
    SELECT strftime(k.sold_at, '%Y-%m') AS month, k.sold_at, k.payment_method, l.product_id, l.quantity, l.unit_cost, l.unit_price,
        round((l.unit_price - l.unit_cost) * l.quantity, 2)::DECIMAL(18,2) AS gross_profit
    FROM cs k JOIN cl l ON k.sale_id = l.sale_id
    LEFT JOIN (SELECT product_id FROM cp WHERE product_id IS NOT NULL) p ON l.product_id = p.product_id
    WHERE k.sale_id IS NOT NULL
)
SELECT * FROM f WHERE product_id IS NOT NULL AND quantity > 0 AND unit_cost > 0 AND unit_price <= unit_cost
