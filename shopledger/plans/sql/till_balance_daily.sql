-- Cash expected in the till per day and in all.
, c AS (
    SELECT CAST(k.sold_at AS DATE) AS day, round(coalesce(sum(l.quantity * l.unit_price), 0), 2)::DECIMAL(18,2) AS amount
    FROM cs k LEFT JOIN cl l ON k.sale_id = l.sale_id
    WHERE k.sale_id IS NOT NULL AND lower(k.payment_method) = 'efectivo' GROUP BY 1
),
r AS (SELECT paid_on AS day, sum(amount) AS amount FROM crp GROUP BY 1),
e AS (SELECT spent_on AS day, sum(amount) AS amount FROM ce GROUP BY 1),
d AS (SELECT day FROM c UNION SELECT day FROM r UNION SELECT day FROM e),
n AS (
    SELECT d.day, coalesce(c.amount, 0)::DECIMAL(18,2) AS cash_sales, coalesce(r.amount, 0)::DECIMAL(18,2) AS repaid,
        coalesce(e.amount, 0)::DECIMAL(18,2) AS paid_out
    FROM d LEFT JOIN c ON c.day = d.day LEFT JOIN r ON r.day IS NOT DISTINCT FROM d.day LEFT JOIN e ON e.day IS NOT DISTINCT FROM d.day
)
SELECT *, (cash_sales + repaid - paid_out)::DECIMAL(18,2) AS net_cash,
    CASE WHEN day IS NOT NULL THEN (SELECT sum(m.cash_sales + m.repaid - m.paid_out) FROM n m WHERE m.day <= n.day) END::DECIMAL(20,2) AS balance
FROM n
