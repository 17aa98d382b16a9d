-- Credit amount against all amounts per month.
, g AS (
    SELECT strftime(k.sold_at, '%Y-%m') AS month,
        round(coalesce(sum(l.quantity * l.unit_price), 0), 2)::DECIMAL(18,2) AS total_amount,
        round(coalesce(sum(CASE WHEN lower(k.payment_method) = 'fiado' THEN l.quantity * l.unit_price END), 0), 2)::DECIMAL(18,2) AS credit_amount
    FROM cs k LEFT JOIN cl l ON k.sale_id = l.sale_id WHERE k.sale_id IS NOT NULL GROUP BY 1
)
SELECT month, total_amount, credit_amount,
    CASE WHEN total_amount > 0 THEN credit_amount::DOUBLE / total_amount::DOUBLE ELSE 0.0 END AS credit_share FROM g
