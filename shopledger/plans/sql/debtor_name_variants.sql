-- Credit customer spellings sharing a normalised key.
, sp AS (
    SELECT customer, count(DISTINCT sale_id)::BIGINT AS credit_sales FROM cs
    WHERE sale_id IS NOT NULL AND lower(payment_method) = 'fiado' AND customer <> 'Sin Nombre' GROUP BY 1
),
k AS (
    SELECT regexp_replace(lower(nfc_normalize(customer)), '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS match_key,
        customer, credit_sales FROM sp
)
SELECT match_key, customer, credit_sales FROM k
WHERE match_key IN (SELECT match_key FROM k GROUP BY 1 HAVING count(*) > 1)
