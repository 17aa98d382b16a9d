-- What each customer still owes by age of the debt, oldest paid off first.
, t AS (SELECT sale_id, sum(quantity * unit_price) AS a FROM cl WHERE sale_id IS NOT NULL GROUP BY 1),
debt AS (
    SELECT k.customer, date_diff('day', CAST(k.sold_at AS DATE), DATE '2024-07-01') AS age, round(coalesce(t.a, 0), 2)::DECIMAL(18,2) AS amount
    FROM cs k LEFT JOIN t ON k.sale_id = t.sale_id
    WHERE k.sale_id IS NOT NULL AND lower(k.payment_method) = 'fiado'
),
owed AS (
    SELECT customer, coalesce(sum(amount) FILTER (WHERE amount > 0 AND age < 30), 0) AS a,
        coalesce(sum(amount) FILTER (WHERE amount > 0 AND age BETWEEN 30 AND 60), 0) AS b,
        coalesce(sum(amount) FILTER (WHERE amount > 0 AND age > 60), 0) AS c,
        coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS returned
    FROM debt GROUP BY 1
),
paid AS (SELECT customer, sum(amount) AS amount FROM crp GROUP BY 1),
r AS (SELECT o.*, greatest(coalesce(p.amount, 0) + returned, 0) AS r FROM owed o LEFT JOIN paid p ON o.customer = p.customer),
k AS (
    SELECT customer, greatest(a - greatest(r - c - b, 0), 0)::DECIMAL(18,2) AS under_30,
        greatest(b - greatest(r - c, 0), 0)::DECIMAL(18,2) AS days_30_60, greatest(c - r, 0)::DECIMAL(18,2) AS over_60
    FROM r
)
SELECT *, (under_30 + days_30_60 + over_60)::DECIMAL(18,2) AS outstanding FROM k
WHERE under_30 + days_30_60 + over_60 > 0
ORDER BY over_60 DESC, days_30_60 DESC, under_30 DESC, customer
