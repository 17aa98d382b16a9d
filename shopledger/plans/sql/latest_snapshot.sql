-- Latest usable snapshot per product, lowest stock on ties.
, ranked AS (
    SELECT product_id, period, closing_stock,
        row_number() OVER (PARTITION BY product_id ORDER BY period DESC, closing_stock ASC) AS rn
    FROM css WHERE product_id IS NOT NULL AND period IS NOT NULL AND closing_stock IS NOT NULL
)
SELECT product_id, period, closing_stock FROM ranked WHERE rn = 1
