WITH latest AS (
  SELECT branch_id, status FROM loan_status_changes WHERE loan_id IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id
    ORDER BY changed_at DESC, posted_at DESC NULLS LAST, change_id DESC NULLS LAST, status DESC NULLS LAST, branch_id DESC NULLS LAST) = 1
)
SELECT branch_id, count(*) AS loan_count, count(status) AS status_count,
  count(*) FILTER (lower(rtrim(status, ' ')) IN ('defaulted', 'written off')) AS bad_loans,
  count(*) FILTER (lower(rtrim(status, ' ')) IN ('defaulted', 'written off')) * 100.0::DOUBLE / nullif(count(status), 0) AS default_rate
FROM latest GROUP BY branch_id
