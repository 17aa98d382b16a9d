-- Ten best products by revenue per month.
, f AS (
    SELECT strftime(k.sold_at, '%Y-%m') AS month, l.product_id, l.quantity, round(l.quantity * l.unit_price, 2) AS subtotal
    FROM cs k JOIN cl l ON k.sale_id = l.sale_id
    LEFT JOIN (SELECT product_id FROM cp WHERE product_id IS NOT NULL) p ON l.product_id = p.product_id
    WHERE k.sale_id IS NOT NULL AND l.product_id IS NOT NULL
),
g AS (SELECT month, product_id, sum(subtotal)::DECIMAL(20,2) AS revenue, sum(quantity)::DECIMAL(20,3) AS units FROM f GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id COLLATE "C" ASC) AS rk FROM g)
SELECT month, rk::INTEGER AS product_rank, product_id, revenue, units FROM r WHERE rk <= 10
