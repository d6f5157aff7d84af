-- loan_repayment_mix: reference result in DuckDB SQL over the bank tables.
WITH joined AS (
    SELECT l.branch_id, p.payment_status, p.amount, lower(rtrim(p.payment_status)) AS s
    FROM loan_payments p LEFT JOIN loans l ON p.loan_id = l.loan_id
), per_branch AS (
    SELECT branch_id, CAST(count(*) AS BIGINT) AS payment_count, CAST(count(payment_status) AS BIGINT) AS status_count,
           CAST(count(*) FILTER (WHERE s = 'paid') AS BIGINT) AS paid,
           CAST(count(*) FILTER (WHERE s = 'late') AS BIGINT) AS late,
           CAST(count(*) FILTER (WHERE s = 'bounced') AS BIGINT) AS bounced,
           CAST(count(*) FILTER (WHERE s = 'partial') AS BIGINT) AS partial,
           CAST(sum(amount) AS DECIMAL(28,2)) AS amount_repaid
    FROM joined GROUP BY branch_id
)
SELECT branch_id, payment_count, status_count, paid, late, bounced, partial, amount_repaid,
       (CAST(paid AS DOUBLE) * 100.0) / NULLIF(CAST(status_count AS DOUBLE), 0) AS paid_share,
       (CAST(late AS DOUBLE) * 100.0) / NULLIF(CAST(status_count AS DOUBLE), 0) AS late_share,
       (CAST(bounced AS DOUBLE) * 100.0) / NULLIF(CAST(status_count AS DOUBLE), 0) AS bounced_share,
       (CAST(partial AS DOUBLE) * 100.0) / NULLIF(CAST(status_count AS DOUBLE), 0) AS partial_share
FROM per_branch
