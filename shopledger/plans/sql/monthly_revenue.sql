-- Settled revenue and gross profit per month.
, settled AS (SELECT * FROM cs WHERE sale_id IS NOT NULL AND lower(payment_method) <> 'fiado')
SELECT strftime(s.sold_at, '%Y-%m') AS month,
    round(coalesce(sum(l.quantity * l.unit_price), 0), 2)::DECIMAL(18,2) AS revenue,
    round(coalesce(sum((l.unit_price - l.unit_cost) * l.quantity), 0), 2)::DECIMAL(18,2) AS gross_profit
FROM settled s LEFT JOIN cl l ON s.sale_id = l.sale_id
GROUP BY 1
