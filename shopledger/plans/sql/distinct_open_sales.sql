-- One typed row per distinct raw open sale row (exact cell text, NULL equal to NULL).
, d AS (
    SELECT DISTINCT ON (r_sale_id, r_sold_at, r_payment_method, r_customer) * FROM parsed_sales WHERE tier = 'open'
)
SELECT tier, sale_id, coalesce(parsed_at, TIMESTAMP '2024-07-01 22:05:00') AS sold_at, parsed_at IS NULL AS time_imputed,
    coalesce(payment_method, 'No Definido') AS payment_method, coalesce(customer, 'Sin Nombre') AS customer
FROM d
