-- Settled revenue and expenses per month, full-joined on the month.
, settled AS (SELECT * FROM cs WHERE sale_id IS NOT NULL AND lower(payment_method) <> 'fiado'),
rev AS (
    SELECT strftime(s.sold_at, '%Y-%m') AS month,
        coalesce(sum(l.quantity * l.unit_price), 0) AS r,
        coalesce(sum((l.unit_price - l.unit_cost) * l.quantity), 0) AS g
    FROM settled s LEFT JOIN cl l ON s.sale_id = l.sale_id GROUP BY 1
),
ex AS (SELECT strftime(spent_on, '%Y-%m') AS month, sum(amount) AS e FROM ce GROUP BY 1),
j AS (
    SELECT coalesce(rev.month, ex.month) AS month, coalesce(r, 0) AS r, coalesce(g, 0) AS g, coalesce(e, 0) AS e
    FROM rev FULL OUTER JOIN ex ON rev.month = ex.month
)
SELECT month, round(r, 2)::DECIMAL(18,2) AS revenue, round(g, 2)::DECIMAL(18,2) AS gross_profit,
    round(e, 2)::DECIMAL(18,2) AS expenses, round(g - e, 2)::DECIMAL(18,2) AS net_profit,
    CASE WHEN r > 0 THEN round(g::DECIMAL(38,18) / r, 4) ELSE 0 END::DECIMAL(10,4) AS gross_margin
FROM j ORDER BY month DESC NULLS LAST
