-- steepest_opening_decline: reference result in DuckDB SQL over the bank tables.
WITH m AS (SELECT branch_id, year(open_date) AS y, month(open_date) AS mo, count(*) AS n FROM accounts GROUP BY branch_id, year(open_date), month(open_date)),
d AS (SELECT *, n - lag(n) OVER (PARTITION BY branch_id ORDER BY y ASC NULLS FIRST, mo ASC NULLS FIRST) AS delta FROM m),
r AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY delta ASC, y ASC NULLS FIRST, mo ASC NULLS FIRST) AS rn
      FROM d WHERE delta IS NOT NULL)
SELECT branch_id, CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month, CAST(delta AS BIGINT) AS steepest_decline
FROM r WHERE rn = 1
