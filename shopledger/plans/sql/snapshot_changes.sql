-- Change in closing stock since each product's previous period.
, pp AS (
    SELECT product_id, period, min(closing_stock) AS closing_stock FROM css
    WHERE product_id IS NOT NULL AND period IS NOT NULL AND closing_stock IS NOT NULL GROUP BY 1, 2
)
SELECT product_id, period, closing_stock,
    lag(period) OVER (PARTITION BY product_id ORDER BY period) AS previous_period,
    lag(closing_stock) OVER (PARTITION BY product_id ORDER BY period) AS previous_stock,
    (closing_stock - lag(closing_stock) OVER (PARTITION BY product_id ORDER BY period))::DECIMAL(13,3) AS change
FROM pp
