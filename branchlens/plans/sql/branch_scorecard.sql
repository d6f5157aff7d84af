-- branch_scorecard: reference result in DuckDB SQL over the bank tables.
WITH m_accounts AS (SELECT branch_id, count(account_id) AS x FROM accounts GROUP BY branch_id),
s_accounts AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT CAST(sum(x) // count(x) AS DOUBLE) FROM m_accounts))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_accounts), 0) AS z_accounts
           FROM m_accounts),
m_loans AS (SELECT branch_id, CAST(sum(loan_amount) AS DECIMAL(28, 2)) AS x FROM loans GROUP BY branch_id),
s_loans AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT avg(CAST(x AS DOUBLE)) FROM m_loans))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_loans), 0) AS z_loans
           FROM m_loans),
m_satisfaction AS (SELECT branch_id, avg_satisfaction AS x FROM (
SELECT p.branch_id, CAST(count(*) AS BIGINT) AS ticket_count, CAST(sum(t.satisfaction_score) AS DOUBLE) / NULLIF(CAST(count(t.satisfaction_score) AS DOUBLE), 0) AS avg_satisfaction
FROM support_tickets t JOIN (
SELECT customer_id, account_id, branch_id, open_date FROM (
  SELECT a.*, row_number() OVER (PARTITION BY customer_id ORDER BY open_date ASC NULLS FIRST, account_id ASC) AS rn
  FROM accounts a WHERE customer_id IN (SELECT customer_id FROM customers)
) ranked WHERE rn = 1) p ON p.customer_id = t.customer_id
GROUP BY p.branch_id) s),
s_satisfaction AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT avg(CAST(x AS DOUBLE)) FROM m_satisfaction))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_satisfaction), 0) AS z_satisfaction
           FROM m_satisfaction),
m_default AS (SELECT branch_id, (CAST(count(*) FILTER (WHERE lower(rtrim(status)) IN ('defaulted', 'written off')) AS DOUBLE) * 100.0) / NULLIF(CAST(count(loan_id) AS DOUBLE), 0) AS x FROM loans GROUP BY branch_id),
s_default AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT avg(CAST(x AS DOUBLE)) FROM m_default))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_default), 0) AS z_default
           FROM m_default),
m_fraud AS (SELECT branch_id, fraud_rate AS x FROM (
SELECT a.branch_id, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(count(*) FILTER (WHERE ct.is_fraud = 1) AS BIGINT) AS flagged,
       (CAST(count(*) FILTER (WHERE ct.is_fraud = 1) AS DOUBLE) * 100.0) / NULLIF(CAST(count(ct.is_fraud) AS DOUBLE), 0) AS fraud_rate
FROM card_transactions ct
LEFT JOIN cards c ON c.card_id = ct.card_id
LEFT JOIN accounts a ON a.account_id = c.account_id
GROUP BY a.branch_id) f),
s_fraud AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT avg(CAST(x AS DOUBLE)) FROM m_fraud))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_fraud), 0) AS z_fraud
           FROM m_fraud),
scored AS (
  SELECT a.branch_id, z_accounts, z_loans, z_satisfaction, z_default, z_fraud,
         z_accounts + z_loans + z_satisfaction - z_default - z_fraud AS final_score
  FROM s_accounts a
  JOIN s_loans l ON l.branch_id = a.branch_id
  JOIN s_satisfaction s ON s.branch_id = a.branch_id
  JOIN s_default d ON d.branch_id = a.branch_id
  JOIN s_fraud f ON f.branch_id = a.branch_id
  WHERE a.branch_id IS NOT NULL)
SELECT * FROM scored
