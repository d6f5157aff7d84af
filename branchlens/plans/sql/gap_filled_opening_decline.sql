-- gap_filled_opening_decline: reference result in DuckDB SQL over the bank tables.
WITH m AS (
SELECT cal.branch_id, year(cal.d) AS y, month(cal.d) AS mo, coalesce(o.n, 0) AS n
FROM (SELECT branch_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS d
      FROM (SELECT branch_id, min(make_date(year(open_date), month(open_date), 1)) AS lo,
                   max(make_date(year(open_date), month(open_date), 1)) AS hi
            FROM accounts WHERE open_date IS NOT NULL GROUP BY branch_id) s) cal
LEFT JOIN (SELECT branch_id, make_date(year(open_date), month(open_date), 1) AS d, count(*) AS n
           FROM accounts WHERE open_date IS NOT NULL GROUP BY branch_id, make_date(year(open_date), month(open_date), 1)) o
  ON o.branch_id IS NOT DISTINCT FROM cal.branch_id AND o.d = cal.d),
d AS (SELECT *, n - lag(n) OVER (PARTITION BY branch_id ORDER BY y ASC NULLS FIRST, mo ASC NULLS FIRST) AS delta FROM m),
r AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY delta ASC, y ASC NULLS FIRST, mo ASC NULLS FIRST) AS rn
      FROM d WHERE delta IS NOT NULL)
SELECT branch_id, CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month, CAST(delta AS BIGINT) AS steepest_decline
FROM r WHERE rn = 1
