-- Month-by-month stock from initial stock and units sold.
, prod AS (SELECT product_id, max(initial_stock) AS initial_stock FROM cp WHERE product_id IS NOT NULL GROUP BY 1),
months AS (SELECT strftime(m, '%Y-%m') AS month FROM range(DATE '2021-07-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(m)),
u AS (
    SELECT l.product_id, strftime(k.sold_at, '%Y-%m') AS month, sum(l.quantity) AS units
    FROM cs k JOIN cl l ON k.sale_id = l.sale_id WHERE k.sale_id IS NOT NULL AND l.product_id IS NOT NULL GROUP BY 1, 2
),
g AS (
    SELECT p.product_id, m.month, p.initial_stock, coalesce(u.units, 0) AS units
    FROM prod p CROSS JOIN months m LEFT JOIN u ON p.product_id = u.product_id AND m.month = u.month
),
c AS (SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM g)
SELECT product_id, month, (initial_stock - cum + units)::DECIMAL(20,3) AS opening, units::DECIMAL(20,3) AS units_sold,
    (initial_stock - cum)::DECIMAL(20,3) AS closing
FROM c
