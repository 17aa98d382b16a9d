-- Stock on hand valued per category.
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
stock AS (SELECT product_id, min(current_stock) AS current_stock FROM inv GROUP BY 1)
SELECT c.category_name, count(*)::BIGINT AS products, sum(greatest(i.current_stock, 0))::DECIMAL(20,3) AS units,
    round(sum(greatest(i.current_stock, 0) * i.list_cost), 2)::DECIMAL(20,2) AS value_at_cost,
    round(sum(greatest(i.current_stock, 0) * i.list_price), 2)::DECIMAL(20,2) AS value_at_price
FROM inv i LEFT JOIN ccat c ON i.category_id = c.category_id
GROUP BY c.category_name
