WITH dated AS (
  SELECT *, date_trunc('month', changed_at AT TIME ZONE 'UTC')::DATE AS changed_month
  FROM loan_status_changes WHERE loan_id IS NOT NULL AND changed_at IS NOT NULL
), months AS (
  SELECT unnest(generate_series((SELECT min(changed_month) FROM dated), (SELECT max(changed_month) FROM dated), INTERVAL 1 MONTH))::DATE AS month
), standing AS (
  SELECT month, loan_id, branch_id, status FROM months JOIN dated ON changed_month <= month
  QUALIFY row_number() OVER (PARTITION BY month, loan_id
    ORDER BY changed_at DESC, posted_at DESC NULLS LAST, change_id DESC NULLS LAST, status DESC NULLS LAST, branch_id DESC NULLS LAST) = 1
)
SELECT month, branch_id, count(*) AS loan_count, count(status) AS status_count,
  count(*) FILTER (lower(rtrim(status, ' ')) IN ('defaulted', 'written off')) AS bad_loans,
  count(*) FILTER (lower(rtrim(status, ' ')) IN ('defaulted', 'written off')) * 100.0::DOUBLE / nullif(count(status), 0) AS default_rate
FROM standing GROUP BY month, branch_id
