-- load_tables: reference result in DuckDB SQL over the bank tables.
SELECT 'branches' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM branches
UNION ALL
SELECT 'employees' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM employees
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM accounts
UNION ALL
SELECT 'cards' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM cards
UNION ALL
SELECT 'loans' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM loans
UNION ALL
SELECT 'account_transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM account_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM card_transactions
UNION ALL
SELECT 'support_tickets' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM support_tickets
UNION ALL
SELECT 'loan_payments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM loan_payments
