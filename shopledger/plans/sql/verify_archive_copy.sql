-- Whole-row multiset differences between each open table and its archive.
, s_open AS (SELECT sale_id, sold_at, payment_method, customer, count(*) AS n FROM open_sales GROUP BY ALL),
s_arch AS (SELECT sale_id, sold_at, payment_method, customer, count(*) AS n FROM archived_sales GROUP BY ALL),
s_cmp AS (
    SELECT coalesce(o.n, 0) AS o, coalesce(a.n, 0) AS a FROM s_open o FULL OUTER JOIN s_arch a
    ON o.sale_id IS NOT DISTINCT FROM a.sale_id AND o.sold_at IS NOT DISTINCT FROM a.sold_at
    AND o.payment_method IS NOT DISTINCT FROM a.payment_method AND o.customer IS NOT DISTINCT FROM a.customer
),
l_open AS (SELECT line_id, sale_id, product_id, quantity, subtotal, unit_cost, unit_price, count(*) AS n FROM open_lines GROUP BY ALL),
l_arch AS (SELECT line_id, sale_id, product_id, quantity, subtotal, unit_cost, unit_price, count(*) AS n FROM archived_lines GROUP BY ALL),
l_cmp AS (
    SELECT coalesce(o.n, 0) AS o, coalesce(a.n, 0) AS a FROM l_open o FULL OUTER JOIN l_arch a
    ON o.line_id IS NOT DISTINCT FROM a.line_id AND o.sale_id IS NOT DISTINCT FROM a.sale_id
    AND o.product_id IS NOT DISTINCT FROM a.product_id AND o.quantity IS NOT DISTINCT FROM a.quantity
    AND o.subtotal IS NOT DISTINCT FROM a.subtotal AND o.unit_cost IS NOT DISTINCT FROM a.unit_cost
    AND o.unit_price IS NOT DISTINCT FROM a.unit_price
)
SELECT 'sales' AS pair, sum(greatest(o - a, 0))::BIGINT AS missing, sum(greatest(a - o, 0))::BIGINT AS extra FROM s_cmp
UNION ALL
SELECT 'lines', sum(greatest(o - a, 0))::BIGINT, sum(greatest(a - o, 0))::BIGINT FROM l_cmp
