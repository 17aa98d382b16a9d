-- Expenses per month and lower-cased type.
SELECT strftime(spent_on, '%Y-%m') AS month, lower(expense_type) AS expense_type, round(sum(amount), 2)::DECIMAL(18,2) AS amount,
    count(*)::BIGINT AS expense_rows
FROM ce GROUP BY 1, 2
