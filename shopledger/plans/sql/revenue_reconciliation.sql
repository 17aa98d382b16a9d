-- All, settled and credit amounts per month.
, g AS (
    SELECT strftime(k.sold_at, '%Y-%m') AS month,
        coalesce(sum(l.quantity * l.unit_price), 0) AS a,
        coalesce(sum(CASE WHEN lower(k.payment_method) <> 'fiado' THEN l.quantity * l.unit_price END), 0) AS s,
        coalesce(sum(CASE WHEN lower(k.payment_method) = 'fiado' THEN l.quantity * l.unit_price END), 0) AS c
    FROM cs k LEFT JOIN cl l ON k.sale_id = l.sale_id WHERE k.sale_id IS NOT NULL GROUP BY 1
)
SELECT month, round(a, 2)::DECIMAL(18,2) AS all_amount, round(s, 2)::DECIMAL(18,2) AS settled_amount,
    round(c, 2)::DECIMAL(18,2) AS credit_amount, round(a - s - c, 2)::DECIMAL(18,2) AS difference FROM g
