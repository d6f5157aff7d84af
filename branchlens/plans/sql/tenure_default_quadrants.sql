-- tenure_default_quadrants: reference result in DuckDB SQL over the bank tables.
WITH j AS (
SELECT t.branch_id, t.employee_count, t.tenure_years, r.default_rate
FROM (
SELECT branch_id, count(employee_id) AS employee_count,
       (CAST(sum(date_diff('day', hire_date, DATE '2026-01-01')) AS DOUBLE)
        / NULLIF(CAST(count(hire_date) AS DOUBLE), 0)) / 365.25 AS tenure_years
FROM employees GROUP BY branch_id) t
JOIN (SELECT branch_id, CAST(round(CAST(CAST((CAST(bad_loans AS DOUBLE) / NULLIF(CAST(loan_count AS DOUBLE), 0)) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS default_rate FROM (
SELECT branch_id, count(loan_id) AS loan_ids, count(status) AS loan_count,
       count(*) FILTER (WHERE lower(rtrim(status)) IN ('defaulted', 'written off')) AS bad_loans
FROM loans GROUP BY branch_id) g) r
  ON r.branch_id = t.branch_id),
m AS (SELECT avg(tenure_years) AS mt, avg(default_rate) AS mr FROM j)
SELECT branch_id, tenure_years, default_rate,
       (CASE WHEN tenure_years IS NULL THEN NULL WHEN tenure_years > mt THEN 'high' ELSE 'low' END)
       || '_tenure_' ||
       (CASE WHEN default_rate IS NULL THEN NULL WHEN default_rate > mr THEN 'high' ELSE 'low' END)
       || '_default' AS quadrant
FROM j, m
