-- staffing_status: reference result in DuckDB SQL over the bank tables.
WITH p AS (
SELECT b.branch_id, e.employee_count, a.account_count,
       CAST(a.account_count AS DOUBLE) / NULLIF(CAST(e.employee_count AS DOUBLE), 0) AS accounts_per_employee
FROM branches b
JOIN (SELECT branch_id, CAST(count(*) AS BIGINT) AS employee_count FROM employees GROUP BY branch_id) e ON e.branch_id = b.branch_id
JOIN (SELECT branch_id, CAST(count(*) AS BIGINT) AS account_count FROM accounts GROUP BY branch_id) a ON a.branch_id = b.branch_id),
s AS (SELECT avg(accounts_per_employee) AS m, stddev_samp(accounts_per_employee) AS sd FROM p)
SELECT branch_id, accounts_per_employee, m AS mean_ratio, sd AS stddev_ratio,
       CASE WHEN accounts_per_employee > m + sd THEN 'Understaffed'
            WHEN accounts_per_employee < m - sd THEN 'Overstaffed'
            ELSE 'Normal' END AS status
FROM p, s
