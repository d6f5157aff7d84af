-- dash_account_kpis_sliced: reference result in DuckDB SQL over the bank tables.
SELECT CAST(count(account_id) AS BIGINT) AS account_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       CAST(count(DISTINCT branch_id) AS BIGINT) AS branch_count,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS total_balance,
       CAST(sum(balance) AS DOUBLE) / NULLIF(CAST(count(balance) AS DOUBLE), 0) AS avg_balance
FROM accounts
WHERE branch_id IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20)
