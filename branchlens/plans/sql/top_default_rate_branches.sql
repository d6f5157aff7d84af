-- top_default_rate_branches: reference result in DuckDB SQL over the bank tables.
WITH g AS (
SELECT branch_id, count(loan_id) AS loan_ids, count(status) AS loan_count,
       count(*) FILTER (WHERE lower(rtrim(status)) IN ('defaulted', 'written off')) AS bad_loans
FROM loans GROUP BY branch_id),
r AS (SELECT branch_id, loan_ids, loan_count, CAST(round(CAST(CAST((CAST(bad_loans AS DOUBLE) / NULLIF(CAST(loan_count AS DOUBLE), 0)) * 100.0 AS STRING) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS default_rate FROM g)
SELECT branch_id, CAST(loan_count AS BIGINT) AS loan_count, default_rate
FROM r WHERE loan_ids >= 101
ORDER BY default_rate DESC NULLS LAST, branch_id ASC NULLS FIRST
LIMIT 5
