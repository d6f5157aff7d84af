-- cumulative_originations: reference result in DuckDB SQL over the bank tables.
WITH known_loans AS (SELECT * FROM loans WHERE branch_id IN (SELECT branch_id FROM branches)),
days AS (
SELECT branch_id, start_date, day_total,
       sum(day_total) OVER (PARTITION BY branch_id ORDER BY start_date ASC NULLS FIRST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
FROM (SELECT branch_id, start_date, sum(loan_amount) AS day_total FROM known_loans GROUP BY branch_id, start_date) d)
SELECT l.branch_id, l.loan_id, l.start_date, l.loan_amount, CAST(d.running AS DECIMAL(28, 2)) AS cumulative_amount
FROM known_loans l JOIN days d ON d.branch_id = l.branch_id AND d.start_date IS NOT DISTINCT FROM l.start_date
