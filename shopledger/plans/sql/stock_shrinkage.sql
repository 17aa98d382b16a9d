-- Stock missing between the counts of 31 May and 30 June 2024.
, n AS (
    SELECT product_id, min(counted_stock) FILTER (WHERE counted_on = DATE '2024-05-31') AS first_count,
        min(counted_stock) FILTER (WHERE counted_on = DATE '2024-06-30') AS last_count
    FROM csc WHERE product_id IS NOT NULL GROUP BY 1
),
b AS (SELECT product_id, sum(quantity) AS q FROM cpu WHERE received_on > DATE '2024-05-31' AND received_on <= DATE '2024-06-30' GROUP BY 1),
s AS (
    SELECT l.product_id, sum(l.quantity) AS q FROM cs k JOIN cl l ON k.sale_id = l.sale_id
    WHERE NOT k.time_imputed AND CAST(k.sold_at AS DATE) > DATE '2024-05-31' AND CAST(k.sold_at AS DATE) <= DATE '2024-06-30' GROUP BY 1
),
p AS (SELECT product_id, max(list_cost) AS list_cost FROM cp GROUP BY 1),
m AS (
    SELECT n.product_id, first_count, coalesce(b.q, 0)::DECIMAL(20,3) AS received, coalesce(s.q, 0)::DECIMAL(20,3) AS sold, last_count, p.list_cost
    FROM n LEFT JOIN b ON n.product_id = b.product_id LEFT JOIN s ON n.product_id = s.product_id LEFT JOIN p ON n.product_id = p.product_id
    WHERE first_count IS NOT NULL AND last_count IS NOT NULL
)
SELECT product_id, first_count, received, sold, last_count, (first_count + received - sold - last_count)::DECIMAL(20,3) AS missing,
    round((first_count + received - sold - last_count) * list_cost, 2)::DECIMAL(20,2) AS missing_value
FROM m
