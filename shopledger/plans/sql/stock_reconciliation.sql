-- Counted against computed stock on the count date.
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
c AS (
    SELECT product_id, min(counted_stock) AS counted_stock, count(*) AS n FROM csc
    WHERE counted_on = DATE '2024-06-30' AND product_id IS NOT NULL AND counted_stock IS NOT NULL GROUP BY 1
)
SELECT coalesce(c.product_id, s.product_id) AS product_id, c.counted_stock, coalesce(c.n, 0)::BIGINT AS count_rows,
    s.current_stock AS computed_stock, (c.counted_stock - s.current_stock)::DECIMAL(19,3) AS difference
FROM c FULL OUTER JOIN stock s ON c.product_id = s.product_id
