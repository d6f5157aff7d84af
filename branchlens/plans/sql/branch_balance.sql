-- branch_balance: reference result in DuckDB SQL over the bank tables.
SELECT b.state, b.branch_id, CAST(a.total_balance AS DECIMAL(28, 2)) AS total_balance, a.account_count
FROM branches b
JOIN (SELECT branch_id, sum(balance) AS total_balance, CAST(count(*) AS BIGINT) AS account_count
      FROM accounts GROUP BY branch_id) a ON a.branch_id = b.branch_id
