-- attribution_disagreement: reference result in DuckDB SQL over the bank tables.
SELECT m.customer_id, m.branch_id AS most_used_branch_id, p.branch_id AS primary_branch_id
FROM (
SELECT customer_id, branch_id, account_count FROM (
  SELECT customer_id, branch_id, account_count,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY account_count DESC, first_open ASC NULLS FIRST, branch_id ASC NULLS FIRST) AS rn
  FROM (SELECT customer_id, branch_id, CAST(count(*) AS BIGINT) AS account_count, min(open_date) AS first_open
        FROM accounts WHERE customer_id IS NOT NULL GROUP BY customer_id, branch_id) c
) ranked WHERE rn = 1) m JOIN (
SELECT customer_id, account_id, branch_id, open_date FROM (
  SELECT a.*, row_number() OVER (PARTITION BY customer_id ORDER BY open_date ASC NULLS FIRST, account_id ASC) AS rn
  FROM accounts a WHERE customer_id IN (SELECT customer_id FROM customers)
) ranked WHERE rn = 1) p ON p.customer_id = m.customer_id
WHERE m.branch_id IS DISTINCT FROM p.branch_id
