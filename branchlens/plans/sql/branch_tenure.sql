-- branch_tenure: reference result in DuckDB SQL over the bank tables.
SELECT branch_id, count(employee_id) AS employee_count,
       (CAST(sum(date_diff('day', hire_date, DATE '2026-01-01')) AS DOUBLE)
        / NULLIF(CAST(count(hire_date) AS DOUBLE), 0)) / 365.25 AS tenure_years
FROM employees GROUP BY branch_id
