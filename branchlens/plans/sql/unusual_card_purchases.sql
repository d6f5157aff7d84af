WITH purchases AS (
  SELECT DISTINCT *, coalesce('=' || lower(rtrim(currency, ' ')), '') AS money
  FROM card_transactions WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL AND amount IS NOT NULL
), judged AS (
  SELECT card_txn_id, card_id, txn_ts, amount, count(*) OVER w AS earlier_count,
    avg(amount::DOUBLE) OVER w AS earlier_mean, stddev_samp(amount::DOUBLE) OVER w AS earlier_stddev
  FROM purchases
  WINDOW w AS (PARTITION BY card_id, money ORDER BY txn_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT * FROM judged WHERE earlier_count >= 30 AND amount::DOUBLE > earlier_mean + 3 * earlier_stddev
