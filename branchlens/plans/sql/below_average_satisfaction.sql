-- below_average_satisfaction: reference result in DuckDB SQL over the bank tables.
WITH pb AS (
SELECT m.branch_id, sum(t.satisfaction_score) AS score_sum, count(t.satisfaction_score) AS scored
FROM support_tickets t JOIN (
SELECT customer_id, branch_id, account_count FROM (
  SELECT customer_id, branch_id, account_count,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY account_count DESC, first_open ASC NULLS FIRST, branch_id ASC NULLS FIRST) AS rn
  FROM (SELECT customer_id, branch_id, CAST(count(*) AS BIGINT) AS account_count, min(open_date) AS first_open
        FROM accounts WHERE customer_id IS NOT NULL GROUP BY customer_id, branch_id) c
) ranked WHERE rn = 1) m ON m.customer_id = t.customer_id
GROUP BY m.branch_id)
SELECT branch_id, CAST(score_sum AS DOUBLE) / NULLIF(CAST(scored AS DOUBLE), 0) AS avg_satisfaction
FROM pb
WHERE CAST(score_sum AS DOUBLE) / NULLIF(CAST(scored AS DOUBLE), 0)
      < (SELECT CAST(sum(satisfaction_score) AS DOUBLE) / NULLIF(CAST(count(satisfaction_score) AS DOUBLE), 0) FROM support_tickets)
