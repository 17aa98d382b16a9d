-- First and last credit purchase per customer.
SELECT k.customer, min(k.sold_at) AS first_credit_at, max(k.sold_at) AS last_credit_at, count(DISTINCT k.sale_id)::BIGINT AS credit_sales,
    round(coalesce(sum(l.quantity * l.unit_price), 0), 2)::DECIMAL(18,2) AS credit_total
FROM cs k LEFT JOIN cl l ON k.sale_id = l.sale_id
WHERE k.sale_id IS NOT NULL AND lower(k.payment_method) = 'fiado'
GROUP BY k.customer
