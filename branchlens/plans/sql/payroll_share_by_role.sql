-- payroll_share_by_role: reference result in DuckDB SQL over the bank tables.
WITH staff AS (SELECT * FROM employees WHERE branch_id IN (SELECT branch_id FROM branches)),
g AS (
  SELECT branch_id, lower(rtrim(role)) AS role_key, min(rtrim(role)) AS role,
         CAST(sum(salary) AS DOUBLE) / NULLIF(CAST(count(salary) AS DOUBLE), 0) AS avg_salary, sum(salary) AS role_salary_spend
  FROM staff GROUP BY branch_id, lower(rtrim(role))),
w AS (SELECT *, sum(role_salary_spend) OVER (PARTITION BY branch_id) AS total_salary_spend FROM g)
SELECT branch_id, role, avg_salary,
       CAST(role_salary_spend AS DECIMAL(28, 2)) AS role_salary_spend,
       CAST(total_salary_spend AS DECIMAL(28, 2)) AS total_salary_spend,
       (CAST(role_salary_spend AS DOUBLE) * 100.0) / NULLIF(CAST(total_salary_spend AS DOUBLE), 0) AS payroll_share_pct
FROM w
