-- branch_headcount: reference result in DuckDB SQL over the bank tables.
SELECT branch_id, CAST(count(employee_id) AS BIGINT) AS employee_count FROM employees GROUP BY branch_id
