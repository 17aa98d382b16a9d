-- Pairs of products in at least ten common sales.
, basket AS (
    SELECT DISTINCT l.sale_id, l.product_id FROM cl l
    WHERE l.quantity > 0 AND l.product_id IS NOT NULL AND l.sale_id IN (SELECT sale_id FROM cs WHERE sale_id IS NOT NULL)
),
n AS (SELECT product_id, count(*) AS n FROM basket GROUP BY 1),
pair AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
    FROM basket a JOIN basket b ON a.sale_id = b.sale_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT product_a, product_b, together AS sales_together,
    (together * (SELECT count(DISTINCT sale_id) FROM basket))::DOUBLE / (a.n * b.n)::DOUBLE AS lift
FROM pair JOIN n a ON product_a = a.product_id JOIN n b ON product_b = b.product_id
