WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id, changed_at ORDER BY posted_at DESC NULLS LAST, change_id DESC NULLS LAST, status DESC NULLS LAST, branch_id DESC NULLS LAST) AS n
  FROM loan_status_changes WHERE loan_id IS NOT NULL AND changed_at IS NOT NULL
), taken AS (
  SELECT *, lower(rtrim(status, ' ')) AS label,
    lag(lower(rtrim(status, ' '))) OVER w AS label_before, lag(branch_id) OVER w AS branch_before, row_number() OVER w AS position
  FROM ranked WHERE n = 1 WINDOW w AS (PARTITION BY loan_id ORDER BY changed_at)
)
SELECT loan_id, status, branch_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY loan_id ORDER BY changed_at) AS valid_to
FROM taken
WHERE position = 1 OR label IS DISTINCT FROM label_before OR branch_id IS DISTINCT FROM branch_before
