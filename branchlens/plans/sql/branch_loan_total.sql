-- branch_loan_total: reference result in DuckDB SQL over the bank tables.
SELECT branch_id, CAST(sum(loan_amount) AS DECIMAL(28, 2)) AS loan_total FROM loans GROUP BY branch_id
