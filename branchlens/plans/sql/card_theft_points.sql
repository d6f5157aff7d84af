WITH first AS (SELECT card_id, min(txn_ts) AS first_fraud FROM card_transactions WHERE is_fraud = 1 GROUP BY card_id),
visits AS (
  SELECT lower(trim(merchant_name, ' ')) AS merchant, card_id, coalesce(bool_or(first_fraud - txn_ts <= INTERVAL 720 HOUR), false) AS hit
  FROM card_transactions LEFT JOIN first USING (card_id)
  WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL AND merchant_name IS NOT NULL AND (first_fraud IS NULL OR txn_ts < first_fraud)
  GROUP BY ALL
)
SELECT merchant, count(*) AS cards_seen, count(*) FILTER (hit) AS cards_hit, count(*) FILTER (hit) * 100.0::DOUBLE / count(*) AS hit_share
FROM visits GROUP BY merchant
