-- top_branch_per_state: reference result in DuckDB SQL over the bank tables.
WITH bb AS (
SELECT b.state, b.branch_id, CAST(a.total_balance AS DECIMAL(28, 2)) AS total_balance, a.account_count
FROM branches b
JOIN (SELECT branch_id, sum(balance) AS total_balance, CAST(count(*) AS BIGINT) AS account_count
      FROM accounts GROUP BY branch_id) a ON a.branch_id = b.branch_id),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY state ORDER BY total_balance DESC NULLS LAST) AS balance_rank FROM bb)
SELECT state, branch_id, total_balance, CAST(balance_rank AS INTEGER) AS balance_rank
FROM ranked WHERE balance_rank = 1
