-- The ten best and ten worst branches; each fact table is read once, as the statistics are windows over one row per branch.
WITH account_count AS (SELECT branch_id, CAST(count(account_id) AS DOUBLE) AS x FROM accounts GROUP BY branch_id),
account_score AS (SELECT branch_id, (x - floor(avg(x) OVER ())) / NULLIF(stddev_samp(x) OVER (), 0) AS z FROM account_count),
lending AS (
  SELECT branch_id, CAST(sum(loan_amount) AS DOUBLE) AS total,
    (CAST(count(*) FILTER (WHERE lower(rtrim(status)) IN ('defaulted', 'written off')) AS DOUBLE) * 100.0) / NULLIF(CAST(count(loan_id) AS DOUBLE), 0) AS bad
  FROM loans GROUP BY branch_id),
lending_score AS (
  SELECT branch_id, (total - avg(total) OVER ()) / NULLIF(stddev_samp(total) OVER (), 0) - (bad - avg(bad) OVER ()) / NULLIF(stddev_samp(bad) OVER (), 0) AS z
  FROM lending),
customer_branch AS (
  SELECT customer_id, branch_id, row_number() OVER (PARTITION BY customer_id ORDER BY open_date ASC NULLS FIRST, account_id ASC) AS n
  FROM accounts WHERE customer_id IN (SELECT customer_id FROM customers)),
satisfaction AS (
  SELECT branch_id, CAST(sum(satisfaction_score) AS DOUBLE) / NULLIF(CAST(count(satisfaction_score) AS DOUBLE), 0) AS x
  FROM support_tickets t JOIN customer_branch c ON c.customer_id = t.customer_id AND n = 1 GROUP BY branch_id),
satisfaction_score AS (SELECT branch_id, (x - avg(x) OVER ()) / NULLIF(stddev_samp(x) OVER (), 0) AS z FROM satisfaction),
per_card AS (SELECT card_id, count(is_fraud) AS judged, count(*) FILTER (WHERE is_fraud = 1) AS flagged FROM card_transactions GROUP BY card_id),
fraud AS (
  SELECT a.branch_id, (CAST(sum(flagged) AS DOUBLE) * 100.0) / NULLIF(CAST(sum(judged) AS DOUBLE), 0) AS x
  FROM per_card p LEFT JOIN cards c ON c.card_id = p.card_id LEFT JOIN accounts a ON a.account_id = c.account_id GROUP BY a.branch_id),
fraud_score AS (SELECT branch_id, (x - avg(x) OVER ()) / NULLIF(stddev_samp(x) OVER (), 0) AS z FROM fraud),
scored AS (
  SELECT a.branch_id, a.z + l.z + s.z - f.z AS final_score
  FROM account_score a
  JOIN lending_score l ON l.branch_id = a.branch_id
  JOIN satisfaction_score s ON s.branch_id = a.branch_id
  JOIN fraud_score f ON f.branch_id = a.branch_id),
ranked AS (
  SELECT branch_id, final_score, row_number() OVER (ORDER BY final_score DESC, branch_id) AS best, row_number() OVER (ORDER BY final_score, branch_id) AS worst
  FROM scored WHERE final_score IS NOT NULL)
SELECT branch_id, final_score FROM ranked CROSS JOIN (VALUES (1), (2)) AS list(side)
WHERE (side = 1 AND best <= 10) OR (side = 2 AND worst <= 10)
