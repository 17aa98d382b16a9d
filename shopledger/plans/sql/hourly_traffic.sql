-- Distinct sales and amount by ISO weekday and hour, readable times only.
SELECT isodow(k.sold_at)::INTEGER AS weekday, hour(k.sold_at)::INTEGER AS hour, count(DISTINCT k.sale_id)::BIGINT AS sales,
    round(coalesce(sum(l.quantity * l.unit_price), 0), 2)::DECIMAL(18,2) AS amount
FROM cs k LEFT JOIN cl l ON k.sale_id = l.sale_id WHERE k.sale_id IS NOT NULL AND NOT k.time_imputed GROUP BY 1, 2
