-- branch_payroll: reference result in DuckDB SQL over the bank tables.
SELECT branch_id, CAST(sum(salary) AS DECIMAL(28, 2)) AS total_salary_spend
FROM employees WHERE branch_id IN (SELECT branch_id FROM branches) GROUP BY branch_id
