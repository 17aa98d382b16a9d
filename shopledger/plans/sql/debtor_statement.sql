-- One row per credit sale row with its lines.
, t AS (SELECT sale_id, count(*) AS n, sum(quantity * unit_price) AS a FROM cl WHERE sale_id IS NOT NULL GROUP BY 1)
SELECT k.customer, k.sale_id, k.sold_at, k.tier, coalesce(t.n, 0)::BIGINT AS line_count, round(coalesce(t.a, 0), 2)::DECIMAL(18,2) AS amount
FROM cs k LEFT JOIN t ON k.sale_id = t.sale_id
WHERE k.sale_id IS NOT NULL AND lower(k.payment_method) = 'fiado'
