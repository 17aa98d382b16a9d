-- Sales, pairs and amount per month.
, g AS (
    SELECT strftime(k.sold_at, '%Y-%m') AS month, count(DISTINCT k.sale_id)::BIGINT AS sales, count(l.sale_id)::BIGINT AS lines,
        round(coalesce(sum(l.quantity * l.unit_price), 0), 2)::DECIMAL(18,2) AS amount
    FROM cs k LEFT JOIN cl l ON k.sale_id = l.sale_id WHERE k.sale_id IS NOT NULL GROUP BY 1
)
SELECT month, sales, lines, amount, lines / sales AS lines_per_sale, amount::DOUBLE / sales AS avg_ticket FROM g
