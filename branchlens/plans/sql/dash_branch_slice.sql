-- dash_branch_slice: reference result in DuckDB SQL over the bank tables.
SELECT * FROM (
SELECT b.branch_id, b.state, b.city, CAST(coalesce(a.n, 0) AS BIGINT) AS account_count
FROM branches b LEFT JOIN (SELECT branch_id, count(*) AS n FROM accounts GROUP BY branch_id) a ON a.branch_id = b.branch_id) p WHERE branch_id IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20)
