-- branch_satisfaction: reference result in DuckDB SQL over the bank tables.
SELECT p.branch_id, CAST(count(*) AS BIGINT) AS ticket_count, CAST(sum(t.satisfaction_score) AS DOUBLE) / NULLIF(CAST(count(t.satisfaction_score) AS DOUBLE), 0) AS avg_satisfaction
FROM support_tickets t JOIN (
SELECT customer_id, account_id, branch_id, open_date FROM (
  SELECT a.*, row_number() OVER (PARTITION BY customer_id ORDER BY open_date ASC NULLS FIRST, account_id ASC) AS rn
  FROM accounts a WHERE customer_id IN (SELECT customer_id FROM customers)
) ranked WHERE rn = 1) p ON p.customer_id = t.customer_id
GROUP BY p.branch_id
