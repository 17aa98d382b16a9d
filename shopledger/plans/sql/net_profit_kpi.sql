-- Sums of the P&L over all months, the undated one included.
, settled AS (SELECT * FROM cs WHERE sale_id IS NOT NULL AND lower(payment_method) <> 'fiado'),
rev AS (
    SELECT strftime(s.sold_at, '%Y-%m') AS month, coalesce(sum(l.quantity * l.unit_price), 0) AS r,
        coalesce(sum((l.unit_price - l.unit_cost) * l.quantity), 0) AS g
    FROM settled s LEFT JOIN cl l ON s.sale_id = l.sale_id GROUP BY 1
),
ex AS (SELECT strftime(spent_on, '%Y-%m') AS month, sum(amount) AS e FROM ce GROUP BY 1),
j AS (
    SELECT round(coalesce(r, 0), 2) AS revenue, round(coalesce(e, 0), 2) AS expenses, round(coalesce(g, 0) - coalesce(e, 0), 2) AS net_profit
    FROM rev FULL OUTER JOIN ex ON rev.month = ex.month
)
SELECT count(*)::BIGINT AS month_count, coalesce(sum(revenue), 0)::DECIMAL(20,2) AS revenue,
    coalesce(sum(expenses), 0)::DECIMAL(20,2) AS expenses, coalesce(sum(net_profit), 0)::DECIMAL(20,2) AS net_profit FROM j
