-- Frozen selling price range per product and month.
SELECT l.product_id, strftime(k.sold_at, '%Y-%m') AS month, min(l.unit_price) AS min_price, max(l.unit_price) AS max_price,
    count(*)::BIGINT AS lines, count(DISTINCT l.unit_price)::BIGINT AS distinct_prices
FROM cs k JOIN cl l ON k.sale_id = l.sale_id
WHERE k.sale_id IS NOT NULL AND l.product_id IS NOT NULL AND l.unit_price > 0
GROUP BY 1, 2
