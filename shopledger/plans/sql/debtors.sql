-- Credit amount and distinct credit sales per customer note.
, credit AS (SELECT * FROM cs WHERE sale_id IS NOT NULL AND lower(payment_method) = 'fiado')
SELECT c.customer, sum(l.quantity * l.unit_price)::DECIMAL(28,5) AS credit_total,
    count(DISTINCT c.sale_id)::BIGINT AS credit_sales
FROM credit c LEFT JOIN cl l ON c.sale_id = l.sale_id
GROUP BY c.customer
