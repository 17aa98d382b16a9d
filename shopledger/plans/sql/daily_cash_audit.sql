-- Distinct sales and amount per day and lower-cased method.
SELECT CAST(k.sold_at AS DATE) AS day, lower(k.payment_method) AS method, count(DISTINCT k.sale_id)::BIGINT AS sales,
    round(coalesce(sum(l.quantity * l.unit_price), 0), 2)::DECIMAL(18,2) AS amount
FROM cs k LEFT JOIN cl l ON k.sale_id = l.sale_id WHERE k.sale_id IS NOT NULL GROUP BY 1, 2
