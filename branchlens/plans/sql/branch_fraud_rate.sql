-- branch_fraud_rate: reference result in DuckDB SQL over the bank tables.
SELECT a.branch_id, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(count(*) FILTER (WHERE ct.is_fraud = 1) AS BIGINT) AS flagged,
       (CAST(count(*) FILTER (WHERE ct.is_fraud = 1) AS DOUBLE) * 100.0) / NULLIF(CAST(count(ct.is_fraud) AS DOUBLE), 0) AS fraud_rate
FROM card_transactions ct
LEFT JOIN cards c ON c.card_id = ct.card_id
LEFT JOIN accounts a ON a.account_id = c.account_id
GROUP BY a.branch_id
