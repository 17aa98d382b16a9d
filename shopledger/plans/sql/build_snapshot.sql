-- Snapshot rows for the month before the close time, from the inventory.
, ranked AS (
    SELECT product_id, closing_stock,
        row_number() OVER (PARTITION BY product_id ORDER BY period DESC, closing_stock ASC) AS rn
    FROM css WHERE product_id IS NOT NULL AND period IS NOT NULL AND closing_stock IS NOT NULL
),
sold AS (SELECT product_id, sum(quantity) AS u FROM ol WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, '2024-06' AS period,
    (coalesce(r.closing_stock, p.initial_stock)::DECIMAL(12,3) - coalesce(s.u, 0))::DECIMAL(18,3) AS closing_stock
FROM cp p LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON p.product_id = r.product_id
LEFT JOIN sold s ON p.product_id = s.product_id WHERE p.product_id IS NOT NULL
