-- Opening stock from the latest snapshot or initial stock, minus open units sold.
, ranked AS (
    SELECT product_id, closing_stock,
        row_number() OVER (PARTITION BY product_id ORDER BY period DESC, closing_stock ASC) AS rn
    FROM css WHERE product_id IS NOT NULL AND period IS NOT NULL AND closing_stock IS NOT NULL
),
sold AS (SELECT product_id, sum(quantity) AS u FROM ol WHERE product_id IS NOT NULL GROUP BY product_id),
base AS (
    SELECT p.product_id, p.product_name, coalesce(r.closing_stock, p.initial_stock)::DECIMAL(12,3) AS opening_stock,
        p.min_stock, coalesce(s.u, 0)::DECIMAL(18,3) AS units_sold
    FROM cp p
    LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON p.product_id = r.product_id
    LEFT JOIN sold s ON p.product_id = s.product_id
    WHERE p.product_id IS NOT NULL
)
SELECT product_id, product_name, opening_stock, min_stock, units_sold,
    (opening_stock - units_sold)::DECIMAL(18,3) AS current_stock,
    CASE WHEN opening_stock - units_sold < 0 THEN 'REVISAR: Stock Negativo'
         WHEN opening_stock - units_sold <= min_stock THEN 'ALERTA: Stock Bajo'
         ELSE 'OK' END AS status
FROM base
