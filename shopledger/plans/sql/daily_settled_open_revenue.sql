-- Settled open sales paired with open lines, per sale day.
, s AS (SELECT * FROM cs WHERE tier = 'open' AND sale_id IS NOT NULL AND lower(payment_method) <> 'fiado')
SELECT CAST(s.sold_at AS DATE) AS day, round(sum(l.quantity * l.unit_price), 2)::DECIMAL(18,2) AS revenue, count(*)::BIGINT AS lines
FROM s JOIN ol l ON s.sale_id = l.sale_id GROUP BY 1
