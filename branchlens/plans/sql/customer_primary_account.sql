-- customer_primary_account: reference result in DuckDB SQL over the bank tables.
SELECT customer_id, account_id, branch_id, open_date FROM (
  SELECT a.*, row_number() OVER (PARTITION BY customer_id ORDER BY open_date ASC NULLS FIRST, account_id ASC) AS rn
  FROM accounts a WHERE customer_id IN (SELECT customer_id FROM customers)
) ranked WHERE rn = 1
