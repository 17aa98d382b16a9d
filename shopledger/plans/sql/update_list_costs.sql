-- Catalogue rows whose cost differs from the latest delivery.
, lc AS (
    SELECT product_id, unit_cost FROM cpu WHERE quantity > 0 AND unit_cost > 0 AND received_on <= DATE '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_on DESC, unit_cost DESC) = 1
)
SELECT cp.product_id, cp.list_cost AS old_cost, lc.unit_cost AS new_cost, cp.list_price,
    round(CASE WHEN cp.list_price > 0 THEN (cp.list_price - lc.unit_cost)::DOUBLE / cp.list_price::DOUBLE ELSE 0 END, 4)::DECIMAL(18,4) AS new_margin
FROM cp JOIN lc ON lc.product_id = cp.product_id WHERE cp.list_cost <> lc.unit_cost
