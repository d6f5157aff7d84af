-- customer_most_used_branch: reference result in DuckDB SQL over the bank tables.
SELECT customer_id, branch_id, account_count FROM (
  SELECT customer_id, branch_id, account_count,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY account_count DESC, first_open ASC NULLS FIRST, branch_id ASC NULLS FIRST) AS rn
  FROM (SELECT customer_id, branch_id, CAST(count(*) AS BIGINT) AS account_count, min(open_date) AS first_open
        FROM accounts WHERE customer_id IS NOT NULL GROUP BY customer_id, branch_id) c
) ranked WHERE rn = 1
