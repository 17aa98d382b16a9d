-- Monthly profit split into debts, stock and cash.
, p AS (
    SELECT strftime(k.sold_at, '%Y-%m') AS month, lower(k.payment_method) = 'fiado' AS credit,
        coalesce(l.quantity * l.unit_price, 0) AS price, coalesce(l.quantity * l.unit_cost, 0) AS cost
    FROM cs k LEFT JOIN cl l ON k.sale_id = l.sale_id WHERE k.sale_id IS NOT NULL
),
s AS (SELECT month, sum(price) AS price, coalesce(sum(price) FILTER (WHERE credit), 0) AS credit, sum(cost) AS cost FROM p GROUP BY 1),
e AS (SELECT strftime(spent_on, '%Y-%m') AS month, sum(amount) AS a FROM ce GROUP BY 1),
r AS (SELECT strftime(paid_on, '%Y-%m') AS month, sum(amount) AS a FROM crp GROUP BY 1),
b AS (SELECT strftime(received_on, '%Y-%m') AS month, sum(quantity * unit_cost) AS a FROM cpu GROUP BY 1),
m AS (SELECT month FROM s UNION SELECT month FROM e UNION SELECT month FROM r UNION SELECT month FROM b),
g AS (
    SELECT m.month,
        round(coalesce(s.price, 0) - coalesce(s.cost, 0) - coalesce(e.a, 0), 2)::DECIMAL(20,2) AS net_profit,
        round(coalesce(s.credit, 0) - coalesce(r.a, 0), 2)::DECIMAL(20,2) AS debt_growth,
        round(coalesce(b.a, 0) - coalesce(s.cost, 0), 2)::DECIMAL(20,2) AS stock_growth
    FROM m LEFT JOIN s ON s.month = m.month LEFT JOIN e ON e.month IS NOT DISTINCT FROM m.month
    LEFT JOIN r ON r.month IS NOT DISTINCT FROM m.month LEFT JOIN b ON b.month IS NOT DISTINCT FROM m.month
)
SELECT *, (net_profit - debt_growth - stock_growth)::DECIMAL(20,2) AS cash_change FROM g
