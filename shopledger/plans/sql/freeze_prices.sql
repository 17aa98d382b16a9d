-- Open lines with blank or unreadable frozen prices stamped from the catalogue.
, lists AS (SELECT product_id, max(list_cost) AS lc, max(list_price) AS lp FROM cp WHERE product_id IS NOT NULL GROUP BY 1),
f AS (
    SELECT t.line_id, t.sale_id, t.product_id,
        coalesce(CASE WHEN regexp_full_match(t.q, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t.q AS DECIMAL(12,3)) END, 0)::DECIMAL(12,3) AS quantity,
        CASE WHEN regexp_full_match(t.c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t.c AS DECIMAL(10,2)) END AS fc,
        CASE WHEN regexp_full_match(t.p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t.p AS DECIMAL(10,2)) END AS fp
    FROM trimmed_lines t WHERE t.tier = 'open'
)
SELECT f.line_id, f.sale_id, f.product_id, f.quantity,
    coalesce(f.fc, lists.lc, 0)::DECIMAL(10,2) AS unit_cost, coalesce(f.fp, lists.lp, 0)::DECIMAL(10,2) AS unit_price,
    round(f.quantity * coalesce(f.fp, lists.lp, 0)::DECIMAL(10,2), 2)::DECIMAL(18,2) AS subtotal,
    CASE WHEN f.fc IS NULL OR f.fp IS NULL THEN 'list' ELSE 'frozen' END AS price_source
FROM f LEFT JOIN lists ON f.product_id = lists.product_id
