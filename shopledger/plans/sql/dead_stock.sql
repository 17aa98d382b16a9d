-- Products with stock and no sale in the 90 days before the run.
, ranked AS (
    SELECT product_id, closing_stock,
        row_number() OVER (PARTITION BY product_id ORDER BY period DESC, closing_stock ASC) AS rn
    FROM css WHERE product_id IS NOT NULL AND period IS NOT NULL AND closing_stock IS NOT NULL
),
sold AS (SELECT product_id, sum(quantity) AS u FROM ol WHERE product_id IS NOT NULL GROUP BY product_id),
inv AS (
    SELECT p.product_id, p.category_id, p.list_cost, p.list_price,
        (coalesce(r.closing_stock, p.initial_stock)::DECIMAL(12,3) - coalesce(s.u, 0))::DECIMAL(18,3) AS current_stock
    FROM cp p LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON p.product_id = r.product_id
    LEFT JOIN sold s ON p.product_id = s.product_id WHERE p.product_id IS NOT NULL
),
stock AS (SELECT product_id, min(current_stock) AS current_stock FROM inv GROUP BY 1),
last AS (
    SELECT l.product_id, max(k.sold_at) AS last_sold_at FROM cs k JOIN cl l ON k.sale_id = l.sale_id
    WHERE k.sale_id IS NOT NULL AND NOT k.time_imputed AND l.product_id IS NOT NULL AND l.quantity > 0 GROUP BY 1
)
SELECT s.product_id, s.current_stock, last.last_sold_at FROM stock s LEFT JOIN last ON s.product_id = last.product_id
WHERE s.current_stock > 0 AND (last.last_sold_at IS NULL OR last.last_sold_at < TIMESTAMP '2024-07-01 22:05:00' - INTERVAL 90 DAY)
