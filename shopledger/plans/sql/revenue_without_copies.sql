-- Monthly settled revenue with and without exact copies of raw rows.
, s2 AS (SELECT DISTINCT r_sale_id, r_sold_at, r_payment_method, r_customer, sale_id, parsed_at, payment_method FROM parsed_sales),
l1 AS (SELECT DISTINCT line_id, sale_id, product_id, quantity, subtotal, unit_cost, unit_price FROM raw_lines),
l2 AS (
    SELECT nullif(regexp_replace(sale_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS sale_id,
        coalesce(try_cast(CASE WHEN regexp_full_match(regexp_replace(quantity, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(quantity, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS DECIMAL(12,3)), 0) AS quantity,
        coalesce(try_cast(CASE WHEN regexp_full_match(regexp_replace(unit_price, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(unit_price, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS DECIMAL(10,2)), 0) AS unit_price
    FROM l1
),
a AS (
    SELECT strftime(s.sold_at, '%Y-%m') AS month, round(coalesce(sum(l.quantity * l.unit_price), 0), 2)::DECIMAL(18,2) AS revenue
    FROM cs s LEFT JOIN cl l ON s.sale_id = l.sale_id WHERE s.sale_id IS NOT NULL AND lower(s.payment_method) <> 'fiado' GROUP BY 1
),
b AS (
    SELECT strftime(coalesce(s.parsed_at, TIMESTAMP '2024-07-01 22:05:00'), '%Y-%m') AS month, round(coalesce(sum(l.quantity * l.unit_price), 0), 2)::DECIMAL(18,2) AS revenue
    FROM s2 s LEFT JOIN l2 l ON s.sale_id = l.sale_id WHERE s.sale_id IS NOT NULL AND lower(coalesce(s.payment_method, 'No Definido')) <> 'fiado' GROUP BY 1
)
SELECT a.month, a.revenue AS revenue_before, coalesce(b.revenue, 0)::DECIMAL(18,2) AS revenue_after, (a.revenue - coalesce(b.revenue, 0))::DECIMAL(18,2) AS copied_revenue
FROM a LEFT JOIN b ON a.month = b.month
