-- Facts summed per product and month.
, f AS (
    SELECT strftime(k.sold_at, '%Y-%m') AS month, l.product_id, l.quantity,
        round(l.quantity * l.unit_price, 2) AS subtotal, round((l.unit_price - l.unit_cost) * l.quantity, 2) AS gp
    FROM cs k JOIN cl l ON k.sale_id = l.sale_id
    LEFT JOIN (SELECT product_id FROM cp WHERE product_id IS NOT NULL) p ON l.product_id = p.product_id
    WHERE k.sale_id IS NOT NULL AND l.product_id IS NOT NULL
)
SELECT product_id, month, sum(quantity)::DECIMAL(20,3) AS units, sum(subtotal)::DECIMAL(20,2) AS revenue,
    sum(gp)::DECIMAL(20,2) AS gross_profit, count(*)::BIGINT AS facts_rows
FROM f GROUP BY product_id, month
