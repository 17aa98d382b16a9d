-- Open sales dated before the open month, with their open-line amount.
, t AS (SELECT sale_id, sum(quantity * unit_price) AS a FROM ol WHERE sale_id IS NOT NULL GROUP BY 1)
SELECT k.sale_id, k.sold_at, strftime(k.sold_at, '%Y-%m') AS month, k.payment_method,
    round(coalesce(t.a, 0), 2)::DECIMAL(18,2) AS amount
FROM cs k LEFT JOIN t ON k.sale_id = t.sale_id
WHERE k.tier = 'open' AND k.sale_id IS NOT NULL AND NOT k.time_imputed AND k.sold_at < TIMESTAMP '2024-06-01 00:00:00'
