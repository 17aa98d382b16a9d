-- Delay of each paid cent of credit: every debt against every payment whose stretch of money it overlaps.
, t AS (SELECT sale_id, sum(quantity * unit_price) AS a FROM cl WHERE sale_id IS NOT NULL GROUP BY 1),
debt AS (
    SELECT k.customer, CAST(k.sold_at AS DATE) AS day, round(coalesce(t.a, 0), 2)::DECIMAL(18,2) AS amount
    FROM cs k LEFT JOIN t ON k.sale_id = t.sale_id
    WHERE k.sale_id IS NOT NULL AND lower(k.payment_method) = 'fiado' AND round(coalesce(t.a, 0), 2) > 0
),
d AS (SELECT *, sum(amount) OVER (PARTITION BY customer ORDER BY day ROWS UNBOUNDED PRECEDING) AS hi FROM debt),
p AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer ORDER BY paid_on ROWS UNBOUNDED PRECEDING) AS hi
    FROM crp WHERE amount > 0 AND paid_on IS NOT NULL
),
o AS (
    SELECT d.customer, least(d.hi, p.hi) - greatest(d.hi - d.amount, p.hi - p.amount) AS cents,
        greatest(date_diff('day', d.day, p.paid_on), 0) AS delay
    FROM d JOIN p ON d.customer = p.customer AND d.hi > p.hi - p.amount AND p.hi > d.hi - d.amount
),
w AS (SELECT customer, sum(cents * delay)::DOUBLE / sum(cents)::DOUBLE AS average_days FROM o GROUP BY 1),
s AS (SELECT customer, sum(amount) AS paid FROM p GROUP BY 1)
SELECT d.customer, sum(d.amount)::DECIMAL(20,2) AS credit, least(sum(d.amount), coalesce(any_value(s.paid), 0))::DECIMAL(20,2) AS paid,
    any_value(w.average_days) AS average_days, min(d.day) FILTER (WHERE d.hi > coalesce(s.paid, 0)) AS unpaid_since
FROM d LEFT JOIN s ON s.customer = d.customer LEFT JOIN w ON w.customer = d.customer GROUP BY 1
