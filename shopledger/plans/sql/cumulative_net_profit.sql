-- Running net profit over dated months.
, settled AS (SELECT * FROM cs WHERE sale_id IS NOT NULL AND lower(payment_method) <> 'fiado'),
rev AS (
    SELECT strftime(s.sold_at, '%Y-%m') AS month, coalesce(sum((l.unit_price - l.unit_cost) * l.quantity), 0) AS g
    FROM settled s LEFT JOIN cl l ON s.sale_id = l.sale_id GROUP BY 1
),
ex AS (SELECT strftime(spent_on, '%Y-%m') AS month, sum(amount) AS e FROM ce GROUP BY 1),
j AS (
    SELECT coalesce(rev.month, ex.month) AS month, round(coalesce(g, 0) - coalesce(e, 0), 2)::DECIMAL(18,2) AS net_profit
    FROM rev FULL OUTER JOIN ex ON rev.month = ex.month
)
SELECT month, net_profit, sum(net_profit) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(20,2) AS running_net_profit
FROM j WHERE month IS NOT NULL
