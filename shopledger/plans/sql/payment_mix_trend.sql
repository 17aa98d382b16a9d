-- Share of each payment method in a month's settled revenue, and its change.
, m AS (
    SELECT strftime(k.sold_at, '%Y-%m') AS month, lower(k.payment_method) AS method,
        round(coalesce(sum(l.quantity * l.unit_price), 0), 2)::DECIMAL(18,2) AS amount
    FROM cs k LEFT JOIN cl l ON k.sale_id = l.sale_id
    WHERE k.sale_id IS NOT NULL AND lower(k.payment_method) <> 'fiado' GROUP BY 1, 2
),
t AS (SELECT month, sum(amount) AS total FROM m GROUP BY 1),
s AS (SELECT m.*, CASE WHEN total > 0 THEN amount::DOUBLE / total::DOUBLE ELSE 0 END AS share FROM m JOIN t USING (month)),
b AS (SELECT *, strftime(strptime(month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m') AS before FROM s)
SELECT b.month, b.method, b.amount, b.share,
    CASE WHEN b.before IN (SELECT month FROM t) THEN b.share - coalesce(p.share, 0) END AS share_change
FROM b LEFT JOIN s p ON p.month = b.before AND p.method = b.method
