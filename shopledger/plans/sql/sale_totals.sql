-- One row per keyed sale row with its line count and total.
, t AS (SELECT sale_id, count(*) AS n, sum(quantity * unit_price) AS a FROM cl WHERE sale_id IS NOT NULL GROUP BY 1)
SELECT k.tier, k.sale_id, k.sold_at, k.payment_method, k.customer, coalesce(t.n, 0)::BIGINT AS line_count,
    round(coalesce(t.a, 0), 2)::DECIMAL(18,2) AS total
FROM cs k LEFT JOIN t ON k.sale_id = t.sale_id WHERE k.sale_id IS NOT NULL
