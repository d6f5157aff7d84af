-- role_payroll: reference result in DuckDB SQL over the bank tables.
SELECT branch_id, min(rtrim(role)) AS role, CAST(sum(salary) AS DOUBLE) / NULLIF(CAST(count(salary) AS DOUBLE), 0) AS avg_salary,
       CAST(sum(salary) AS DECIMAL(28, 2)) AS role_salary_spend
FROM employees WHERE branch_id IN (SELECT branch_id FROM branches)
GROUP BY branch_id, lower(rtrim(role))
