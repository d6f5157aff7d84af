WITH rows AS (SELECT DISTINCT *, lower(rtrim(txn_type, ' ')) AS kind FROM account_transactions),
monthly AS (
  SELECT account_id, date_trunc('month', txn_date)::DATE AS month, balance,
    coalesce(sum(amount) FILTER (kind IN ('credit', 'reversal')), 0) AS money_in,
    coalesce(sum(amount) FILTER (kind IN ('debit', 'fee')), 0) AS money_out, count(*) AS txn_count
  FROM rows JOIN accounts USING (account_id)
  WHERE txn_date IS NOT NULL AND amount IS NOT NULL AND kind IN ('credit', 'reversal', 'debit', 'fee')
  GROUP BY ALL
)
SELECT account_id, month,
  balance - sum(money_in - money_out) OVER (PARTITION BY account_id ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS opening_balance,
  money_in, money_out,
  balance - coalesce(sum(money_in - money_out) OVER (PARTITION BY account_id ORDER BY month ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS closing_balance,
  txn_count
FROM monthly
