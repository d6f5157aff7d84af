-- monthly_account_openings: reference result in DuckDB SQL over the bank tables.
SELECT branch_id, CAST(year(open_date) AS INTEGER) AS year, CAST(month(open_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS openings
FROM accounts GROUP BY branch_id, year(open_date), month(open_date)
