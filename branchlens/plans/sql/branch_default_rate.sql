-- branch_default_rate: reference result in DuckDB SQL over the bank tables.
SELECT branch_id, CAST(count(loan_id) AS BIGINT) AS loan_count, CAST(count(status) AS BIGINT) AS status_count,
       CAST(count(*) FILTER (WHERE lower(rtrim(status)) IN ('defaulted', 'written off')) AS BIGINT) AS bad_loans,
       (CAST(count(*) FILTER (WHERE lower(rtrim(status)) IN ('defaulted', 'written off')) AS DOUBLE) * 100.0) / NULLIF(CAST(count(status) AS DOUBLE), 0) AS default_rate
FROM loans GROUP BY branch_id
