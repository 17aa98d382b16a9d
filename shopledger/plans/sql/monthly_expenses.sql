-- Expenses per month, unreadable dates in the NULL month.
SELECT strftime(spent_on, '%Y-%m') AS month, round(sum(amount), 2)::DECIMAL(18,2) AS expenses,
    count(*)::BIGINT AS expense_rows
FROM ce GROUP BY 1
