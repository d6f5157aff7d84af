SELECT account_id, customer_id, branch_id, balance, last_txn_date
FROM accounts LEFT JOIN (SELECT account_id, max(txn_date) AS last_txn_date FROM account_transactions GROUP BY account_id) USING (account_id)
WHERE lower(rtrim(account_status, ' ')) = 'active' AND coalesce(last_txn_date, open_date, DATE '1900-01-01') < DATE '2023-01-01'
