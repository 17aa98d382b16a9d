-- Each product paired with every snapshot row of its id.
, sold AS (SELECT product_id, sum(quantity) AS u FROM ol WHERE product_id IS NOT NULL GROUP BY product_id),
base AS (
    SELECT p.product_id, p.product_name, coalesce(s.closing_stock, p.initial_stock)::DECIMAL(12,3) AS opening_stock,
        p.min_stock, coalesce(u.u, 0)::DECIMAL(18,3) AS units_sold
    FROM cp p
    LEFT JOIN css s ON p.product_id = s.product_id
    LEFT JOIN sold u ON p.product_id = u.product_id
    WHERE p.product_id IS NOT NULL
)
SELECT product_id, product_name, opening_stock, min_stock, units_sold,
    (opening_stock - units_sold)::DECIMAL(18,3) AS current_stock,
    CASE WHEN opening_stock - units_sold < 0 THEN 'REVISAR: Stock Negativo'
         WHEN opening_stock - units_sold <= min_stock THEN 'ALERTA: Stock Bajo'
         ELSE 'OK' END AS status
FROM base
