-- monthly_transaction_volume: reference result in DuckDB SQL over the bank tables.
SELECT a.branch_id, CAST(date_trunc('month', t.txn_date) AS DATE) AS txn_month,
       CAST(sum(t.amount) AS DECIMAL(28, 2)) AS amount, CAST(count(*) AS BIGINT) AS txn_count
FROM account_transactions t JOIN accounts a ON a.account_id = t.account_id
GROUP BY a.branch_id, CAST(date_trunc('month', t.txn_date) AS DATE)
