-- validate_tables: reference result in DuckDB SQL over the bank tables.
SELECT 'branches' AS table_name, 'null_key' AS check_name, CAST(count(*) AS BIGINT) AS failing_rows FROM branches WHERE branch_id IS NULL
UNION ALL
SELECT 'branches', 'repeated_row', CAST((SELECT count(*) FROM branches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM branches) d) AS BIGINT)
UNION ALL
SELECT 'employees' AS table_name, 'null_key' AS check_name, CAST(count(*) AS BIGINT) AS failing_rows FROM employees WHERE employee_id IS NULL
UNION ALL
SELECT 'employees', 'repeated_row', CAST((SELECT count(*) FROM employees) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employees) d) AS BIGINT)
UNION ALL
SELECT 'employees', 'dangling_reference', CAST(count(*) AS BIGINT) FROM employees x WHERE (x.branch_id IS NOT NULL AND x.branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL))
UNION ALL
SELECT 'customers' AS table_name, 'null_key' AS check_name, CAST(count(*) AS BIGINT) AS failing_rows FROM customers WHERE customer_id IS NULL
UNION ALL
SELECT 'customers', 'repeated_row', CAST((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers) d) AS BIGINT)
UNION ALL
SELECT 'accounts' AS table_name, 'null_key' AS check_name, CAST(count(*) AS BIGINT) AS failing_rows FROM accounts WHERE account_id IS NULL
UNION ALL
SELECT 'accounts', 'repeated_row', CAST((SELECT count(*) FROM accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts) d) AS BIGINT)
UNION ALL
SELECT 'accounts', 'dangling_reference', CAST(count(*) AS BIGINT) FROM accounts x WHERE (x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) OR (x.branch_id IS NOT NULL AND x.branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL))
UNION ALL
SELECT 'cards' AS table_name, 'null_key' AS check_name, CAST(count(*) AS BIGINT) AS failing_rows FROM cards WHERE card_id IS NULL
UNION ALL
SELECT 'cards', 'repeated_row', CAST((SELECT count(*) FROM cards) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cards) d) AS BIGINT)
UNION ALL
SELECT 'cards', 'dangling_reference', CAST(count(*) AS BIGINT) FROM cards x WHERE (x.account_id IS NOT NULL AND x.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL))
UNION ALL
SELECT 'loans' AS table_name, 'null_key' AS check_name, CAST(count(*) AS BIGINT) AS failing_rows FROM loans WHERE loan_id IS NULL
UNION ALL
SELECT 'loans', 'repeated_row', CAST((SELECT count(*) FROM loans) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loans) d) AS BIGINT)
UNION ALL
SELECT 'loans', 'dangling_reference', CAST(count(*) AS BIGINT) FROM loans x WHERE (x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) OR (x.branch_id IS NOT NULL AND x.branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL))
UNION ALL
SELECT 'account_transactions' AS table_name, 'null_key' AS check_name, CAST(count(*) AS BIGINT) AS failing_rows FROM account_transactions WHERE txn_id IS NULL
UNION ALL
SELECT 'account_transactions', 'repeated_row', CAST((SELECT count(*) FROM account_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM account_transactions) d) AS BIGINT)
UNION ALL
SELECT 'account_transactions', 'dangling_reference', CAST(count(*) AS BIGINT) FROM account_transactions x WHERE (x.account_id IS NOT NULL AND x.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL))
UNION ALL
SELECT 'card_transactions' AS table_name, 'null_key' AS check_name, CAST(count(*) AS BIGINT) AS failing_rows FROM card_transactions WHERE card_txn_id IS NULL
UNION ALL
SELECT 'card_transactions', 'repeated_row', CAST((SELECT count(*) FROM card_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions) d) AS BIGINT)
UNION ALL
SELECT 'card_transactions', 'dangling_reference', CAST(count(*) AS BIGINT) FROM card_transactions x WHERE (x.card_id IS NOT NULL AND x.card_id NOT IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL))
UNION ALL
SELECT 'card_transactions', 'out_of_range', CAST(count(*) AS BIGINT) FROM card_transactions WHERE is_fraud IS NOT NULL AND is_fraud NOT IN (0, 1)
UNION ALL
SELECT 'support_tickets' AS table_name, 'null_key' AS check_name, CAST(count(*) AS BIGINT) AS failing_rows FROM support_tickets WHERE ticket_id IS NULL
UNION ALL
SELECT 'support_tickets', 'repeated_row', CAST((SELECT count(*) FROM support_tickets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM support_tickets) d) AS BIGINT)
UNION ALL
SELECT 'support_tickets', 'dangling_reference', CAST(count(*) AS BIGINT) FROM support_tickets x WHERE (x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
UNION ALL
SELECT 'support_tickets', 'out_of_range', CAST(count(*) AS BIGINT) FROM support_tickets WHERE satisfaction_score IS NOT NULL AND satisfaction_score NOT IN (1, 2, 3, 4, 5)
UNION ALL
SELECT 'loan_payments' AS table_name, 'null_key' AS check_name, CAST(count(*) AS BIGINT) AS failing_rows FROM loan_payments WHERE payment_id IS NULL
UNION ALL
SELECT 'loan_payments', 'repeated_row', CAST((SELECT count(*) FROM loan_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_payments) d) AS BIGINT)
UNION ALL
SELECT 'loan_payments', 'dangling_reference', CAST(count(*) AS BIGINT) FROM loan_payments x WHERE (x.loan_id IS NOT NULL AND x.loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL))
