-- Settled revenue against the same month a year before.
, settled AS (SELECT * FROM cs WHERE sale_id IS NOT NULL AND lower(payment_method) <> 'fiado'),
r AS (
    SELECT strftime(s.sold_at, '%Y-%m') AS month,
        round(coalesce(sum(l.quantity * l.unit_price), 0), 2)::DECIMAL(18,2) AS revenue
    FROM settled s LEFT JOIN cl l ON s.sale_id = l.sale_id GROUP BY 1
)
SELECT a.month, a.revenue, b.revenue AS prior_revenue,
    CASE WHEN b.revenue > 0 THEN (a.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE END AS change_ratio
FROM r a LEFT JOIN r b ON strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m') = b.month
