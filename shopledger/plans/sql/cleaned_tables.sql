-- Cleaned views of the raw tables, as DuckDB SQL; reference queries append to this WITH list.
-- ws: Unicode white space plus ASCII separators 0x1C-0x1F.
WITH
raw_sales AS (
    SELECT 'open' AS tier, sale_id, sold_at, payment_method, customer FROM open_sales
    UNION ALL
    SELECT 'archived' AS tier, sale_id, sold_at, payment_method, customer FROM archived_sales
),
trimmed_sales AS (
    SELECT tier, sale_id AS r_sale_id, sold_at AS r_sold_at, payment_method AS r_payment_method, customer AS r_customer,
        nullif(regexp_replace(sale_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS sale_id,
        coalesce(regexp_replace(sold_at, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS t,
        nullif(regexp_replace(payment_method, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS payment_method,
        nullif(regexp_replace(customer, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS customer
    FROM raw_sales
),
parsed_sales AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?)?') THEN
                try_strptime(printf('%s-%s-%s %s:%s:%s',
                    regexp_extract(t, '^([0-9]+)/([0-9]+)/([0-9]+)', 3),
                    lpad(regexp_extract(t, '^([0-9]+)/([0-9]+)/([0-9]+)', 2), 2, '0'),
                    lpad(regexp_extract(t, '^([0-9]+)/([0-9]+)/([0-9]+)', 1), 2, '0'),
                    lpad(coalesce(nullif(regexp_extract(t, ' ([0-9]+):([0-9]+)', 1), ''), '0'), 2, '0'),
                    coalesce(nullif(regexp_extract(t, ' ([0-9]+):([0-9]+)', 2), ''), '00'),
                    coalesce(nullif(regexp_extract(t, ' [0-9]+:[0-9]+:([0-9]+)', 1), ''), '00')),
                    '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN
                try_strptime(t, '%Y-%m-%d %H:%M:%S')
        END AS parsed_at
    FROM trimmed_sales
),
cs AS (
    SELECT tier, sale_id,
        coalesce(parsed_at, TIMESTAMP '2024-07-01 22:05:00') AS sold_at,
        parsed_at IS NULL AS time_imputed,
        coalesce(payment_method, 'No Definido') AS payment_method,
        coalesce(customer, 'Sin Nombre') AS customer
    FROM parsed_sales
),
raw_lines AS (
    SELECT 'open' AS tier, * FROM open_lines
    UNION ALL
    SELECT 'archived' AS tier, * FROM archived_lines
),
trimmed_lines AS (
    SELECT tier,
        nullif(regexp_replace(line_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS line_id,
        nullif(regexp_replace(sale_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS sale_id,
        nullif(regexp_replace(product_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS product_id,
        coalesce(regexp_replace(quantity, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS q,
        coalesce(regexp_replace(unit_cost, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS c,
        coalesce(regexp_replace(unit_price, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS p
    FROM raw_lines
),
cl AS (
    SELECT tier, line_id, sale_id, product_id,
        coalesce(CASE WHEN regexp_full_match(q, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(q AS DECIMAL(12,3)) END, 0)::DECIMAL(12,3) AS quantity,
        coalesce(CASE WHEN regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(c AS DECIMAL(10,2)) END, 0)::DECIMAL(10,2) AS unit_cost,
        coalesce(CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(p AS DECIMAL(10,2)) END, 0)::DECIMAL(10,2) AS unit_price
    FROM trimmed_lines
),
trimmed_products AS (
    SELECT
        nullif(regexp_replace(product_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS product_id,
        nullif(regexp_replace(category_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS category_id,
        nullif(regexp_replace(product_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS product_name,
        coalesce(regexp_replace(list_cost, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS lc,
        coalesce(regexp_replace(list_price, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS lp,
        coalesce(regexp_replace(initial_stock, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS ist,
        coalesce(regexp_replace(min_stock, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS mst
    FROM products
),
cp AS (
    SELECT product_id, category_id, product_name,
        coalesce(CASE WHEN regexp_full_match(lc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(lc AS DECIMAL(10,2)) END, 0)::DECIMAL(10,2) AS list_cost,
        coalesce(CASE WHEN regexp_full_match(lp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(lp AS DECIMAL(10,2)) END, 0)::DECIMAL(10,2) AS list_price,
        coalesce(CASE WHEN regexp_full_match(ist, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(ist AS DECIMAL(12,3)) END, 0)::DECIMAL(12,3) AS initial_stock,
        coalesce(CASE WHEN regexp_full_match(mst, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(mst AS DECIMAL(12,3)) END, 0)::DECIMAL(12,3) AS min_stock
    FROM trimmed_products
),
trimmed_expenses AS (
    SELECT
        nullif(regexp_replace(expense_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS expense_id,
        coalesce(regexp_replace(spent_on, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS d,
        nullif(regexp_replace(expense_type, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS expense_type,
        nullif(regexp_replace(description, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS description,
        coalesce(regexp_replace(amount, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS a
    FROM expenses
),
ce AS (
    SELECT expense_id,
        CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
            CAST(try_strptime(printf('%s-%s-%s',
                regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 3),
                lpad(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0'),
                lpad(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0')), '%Y-%m-%d') AS DATE)
        END AS spent_on,
        expense_type, description,
        coalesce(CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(a AS DECIMAL(10,2)) END, 0)::DECIMAL(10,2) AS amount
    FROM trimmed_expenses
),
trimmed_snapshots AS (
    SELECT
        nullif(regexp_replace(product_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS product_id,
        nullif(regexp_replace(period, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS period,
        coalesce(regexp_replace(closing_stock, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS s
    FROM stock_snapshots
),
css AS (
    SELECT product_id, period,
        CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(s AS DECIMAL(12,3)) END AS closing_stock
    FROM trimmed_snapshots
),
ol AS (
    SELECT * FROM cl WHERE tier = 'open'
),
trimmed_counts AS (
    SELECT nullif(regexp_replace(product_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS product_id,
        coalesce(regexp_replace(counted_stock, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS s,
        coalesce(regexp_replace(counted_on, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS d
    FROM stock_counts
),
csc AS (
    SELECT product_id,
        CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(s AS DECIMAL(12,3)) END AS counted_stock,
        CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
            CAST(try_strptime(printf('%s-%s-%s',
                regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 3),
                lpad(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0'),
                lpad(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0')), '%Y-%m-%d') AS DATE)
        END AS counted_on
    FROM trimmed_counts
),
ccat AS (
    SELECT nullif(regexp_replace(category_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS category_id, nullif(regexp_replace(category_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS category_name
    FROM categories
),
crp AS (
    SELECT customer, CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
            CAST(try_strptime(printf('%s-%s-%s',
                regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 3),
                lpad(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0'),
                lpad(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0')), '%Y-%m-%d') AS DATE)
        END AS paid_on,
        coalesce(CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(a AS DECIMAL(10,2)) END, 0)::DECIMAL(10,2) AS amount
    FROM (SELECT coalesce(nullif(regexp_replace(customer, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'Sin Nombre') AS customer,
        coalesce(regexp_replace(paid_on, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS d, coalesce(regexp_replace(amount, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS a FROM repayments)
),
cpu AS (
    SELECT product_id, CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
            CAST(try_strptime(printf('%s-%s-%s',
                regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 3),
                lpad(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0'),
                lpad(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0')), '%Y-%m-%d') AS DATE)
        END AS received_on,
        coalesce(CASE WHEN regexp_full_match(q, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(q AS DECIMAL(12,3)) END, 0)::DECIMAL(12,3) AS quantity,
        coalesce(CASE WHEN regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(c AS DECIMAL(10,2)) END, 0)::DECIMAL(10,2) AS unit_cost
    FROM (SELECT nullif(regexp_replace(product_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS product_id,
        coalesce(regexp_replace(received_on, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS d, coalesce(regexp_replace(quantity, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS q,
        coalesce(regexp_replace(unit_cost, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS c FROM purchases)
)
