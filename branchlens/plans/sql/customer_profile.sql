SELECT customer_id,
  (SELECT count(*) FROM accounts a WHERE a.customer_id = c.customer_id) AS account_count,
  (SELECT sum(balance)::DECIMAL(28, 2) FROM accounts a WHERE a.customer_id = c.customer_id) AS total_balance,
  (SELECT count(*) FROM accounts a JOIN cards USING (account_id) WHERE a.customer_id = c.customer_id) AS card_count,
  (SELECT count(*) FROM accounts a JOIN cards USING (account_id) JOIN card_transactions USING (card_id) WHERE a.customer_id = c.customer_id) AS purchase_count,
  (SELECT max(txn_ts) FROM accounts a JOIN cards USING (account_id) JOIN card_transactions USING (card_id) WHERE a.customer_id = c.customer_id) AS last_purchase_at,
  (SELECT count(*) FROM loans l WHERE l.customer_id = c.customer_id) AS loan_count,
  (SELECT sum(loan_amount)::DECIMAL(28, 2) FROM loans l WHERE l.customer_id = c.customer_id) AS loan_total,
  (SELECT count(*) FROM support_tickets s WHERE s.customer_id = c.customer_id) AS ticket_count
FROM customers c
