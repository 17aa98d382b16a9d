-- Fixed costs per item and month, with the months that have none.
, f AS (
    SELECT lower(description) AS d, date_trunc('month', spent_on)::DATE AS m, amount FROM ce
    WHERE lower(expense_type) = 'fijo' AND description IS NOT NULL AND spent_on IS NOT NULL
),
i AS (
    SELECT coalesce(nullif(trim(regexp_extract(d, '^((?s:.)*?(?:^|[^\pL\pM\pN_]))(?:enero|febrero|marzo|abril|mayo|junio|julio|agosto|septiembre|octubre|noviembre|diciembre)(?:[^\pL\pM\pN_]|$)', 1)), ''), d) AS item, m, amount
    FROM f
),
g AS (SELECT item, unnest(generate_series(min(m)::TIMESTAMP, (SELECT max(m) FROM i)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM i GROUP BY 1),
s AS (SELECT item, m, sum(amount) AS amount FROM i GROUP BY 1, 2)
SELECT g.item, strftime(g.m, '%Y-%m') AS month, coalesce(s.amount, 0)::DECIMAL(18,2) AS amount, s.item IS NOT NULL AS recorded
FROM g LEFT JOIN s ON g.item = s.item AND g.m = s.m
