-- Keys found in two or more rows of one table, with distinct whole rows.
SELECT 'open_sales' AS table_name, key_value, count(*)::BIGINT AS row_count, count(DISTINCT r)::BIGINT AS distinct_rows
FROM (SELECT nullif(regexp_replace(sale_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS key_value, row(sale_id, sold_at, payment_method, customer) AS r FROM open_sales) WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
UNION ALL
SELECT 'archived_sales' AS table_name, key_value, count(*)::BIGINT AS row_count, count(DISTINCT r)::BIGINT AS distinct_rows
FROM (SELECT nullif(regexp_replace(sale_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS key_value, row(sale_id, sold_at, payment_method, customer) AS r FROM archived_sales) WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
UNION ALL
SELECT 'open_lines' AS table_name, key_value, count(*)::BIGINT AS row_count, count(DISTINCT r)::BIGINT AS distinct_rows
FROM (SELECT nullif(regexp_replace(line_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS key_value, row(line_id, sale_id, product_id, quantity, subtotal, unit_cost, unit_price) AS r FROM open_lines) WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
UNION ALL
SELECT 'archived_lines' AS table_name, key_value, count(*)::BIGINT AS row_count, count(DISTINCT r)::BIGINT AS distinct_rows
FROM (SELECT nullif(regexp_replace(line_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS key_value, row(line_id, sale_id, product_id, quantity, subtotal, unit_cost, unit_price) AS r FROM archived_lines) WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, key_value, count(*)::BIGINT AS row_count, count(DISTINCT r)::BIGINT AS distinct_rows
FROM (SELECT nullif(regexp_replace(product_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS key_value, row(product_id, category_id, product_name, list_cost, list_price, initial_stock, min_stock) AS r FROM products) WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
UNION ALL
SELECT 'expenses' AS table_name, key_value, count(*)::BIGINT AS row_count, count(DISTINCT r)::BIGINT AS distinct_rows
FROM (SELECT nullif(regexp_replace(expense_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS key_value, row(expense_id, spent_on, expense_type, description, amount) AS r FROM expenses) WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
UNION ALL
SELECT 'stock_snapshots' AS table_name, key_value, count(*)::BIGINT AS row_count, count(DISTINCT r)::BIGINT AS distinct_rows
FROM (SELECT CASE WHEN NOT coalesce(regexp_replace(product_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') = '' AND NOT coalesce(regexp_replace(period, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') = '' THEN regexp_replace(product_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') || '|' || regexp_replace(period, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS key_value, row(product_id, period, closing_stock) AS r FROM stock_snapshots) WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
