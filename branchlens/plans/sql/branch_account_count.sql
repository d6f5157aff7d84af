-- branch_account_count: reference result in DuckDB SQL over the bank tables.
SELECT branch_id, CAST(count(account_id) AS BIGINT) AS account_count FROM accounts GROUP BY branch_id
