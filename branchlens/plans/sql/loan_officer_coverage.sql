-- loan_officer_coverage: reference result in DuckDB SQL over the bank tables.
SELECT o.branch_id, o.loan_officers, a.active_loans,
       (CAST(o.loan_officers AS DOUBLE) * 100.0) / NULLIF(CAST(a.active_loans AS DOUBLE), 0) AS officers_per_100_loans
FROM (SELECT branch_id, CAST(count(*) FILTER (WHERE lower(rtrim(role)) = 'loan officer') AS BIGINT) AS loan_officers
      FROM employees WHERE branch_id IS NOT NULL GROUP BY branch_id) o
JOIN (SELECT branch_id, CAST(count(*) FILTER (WHERE lower(rtrim(status)) = 'active') AS BIGINT) AS active_loans
      FROM loans WHERE branch_id IS NOT NULL GROUP BY branch_id) a ON a.branch_id = o.branch_id
