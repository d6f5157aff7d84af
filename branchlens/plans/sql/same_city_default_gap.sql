-- same_city_default_gap: reference result in DuckDB SQL over the bank tables.
WITH rates AS (
  SELECT branch_id, (CAST(count(*) FILTER (WHERE lower(rtrim(status)) IN ('defaulted', 'written off')) AS DOUBLE) * 100.0) / NULLIF(CAST(count(loan_amount) AS DOUBLE), 0) AS rate
  FROM loans WHERE branch_id IN (SELECT branch_id FROM branches) GROUP BY branch_id),
c AS (SELECT r.branch_id, r.rate, b.city, lower(rtrim(b.city)) AS city_key
      FROM rates r JOIN branches b ON b.branch_id = r.branch_id WHERE b.city IS NOT NULL)
SELECT x.branch_id AS branch_id_1, y.branch_id AS branch_id_2, x.city,
       CAST(round(CAST(CAST(x.rate AS STRING) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS default_rate_1, CAST(round(CAST(CAST(y.rate AS STRING) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS default_rate_2,
       CAST(round(CAST(CAST(abs(x.rate - y.rate) AS STRING) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS rate_gap
FROM c x JOIN c y ON x.city_key = y.city_key AND x.branch_id < y.branch_id
