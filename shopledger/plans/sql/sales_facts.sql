-- Line-level facts: keyed sales, left-joined to lines and then to product names.
, keyed AS (SELECT * FROM cs WHERE sale_id IS NOT NULL)
SELECT strftime(k.sold_at, '%Y-%m') AS month, k.sold_at, k.payment_method,
    l.product_id, p.product_name, l.quantity, l.unit_cost, l.unit_price,
    round(l.quantity * l.unit_price, 2)::DECIMAL(18,2) AS subtotal,
    round((l.unit_price - l.unit_cost) * l.quantity, 2)::DECIMAL(18,2) AS gross_profit
FROM keyed k
LEFT JOIN cl l ON k.sale_id = l.sale_id
LEFT JOIN (SELECT product_id, product_name FROM cp WHERE product_id IS NOT NULL) p ON l.product_id = p.product_id
