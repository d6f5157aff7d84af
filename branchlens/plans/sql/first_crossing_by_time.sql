-- first_crossing_by_time: reference result in DuckDB SQL over the bank tables.
WITH known_loans AS (SELECT * FROM loans WHERE branch_id IN (SELECT branch_id FROM branches) AND start_date IS NOT NULL),
days AS (
SELECT branch_id, start_date, day_total,
       sum(day_total) OVER (PARTITION BY branch_id ORDER BY start_date ASC NULLS FIRST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
FROM (SELECT branch_id, start_date, sum(loan_amount) AS day_total FROM known_loans GROUP BY branch_id, start_date) d),
over AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY start_date ASC) AS rn
         FROM days WHERE running > 50000000)
SELECT branch_id, start_date AS crossing_date, CAST(running AS DECIMAL(28, 2)) AS cumulative_amount
FROM over WHERE rn = 1
