-- refresh_dashboard: reference row counts in DuckDB SQL over the bank tables.
SELECT 'dash_account_kpis' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT CAST(count(account_id) AS BIGINT) AS account_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       CAST(count(DISTINCT branch_id) AS BIGINT) AS branch_count,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS total_balance,
       CAST(sum(balance) AS DOUBLE) / NULLIF(CAST(count(balance) AS DOUBLE), 0) AS avg_balance
FROM accounts
) q0
UNION ALL
SELECT 'dash_account_distribution' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH g AS (SELECT branch_id, CAST(count(*) AS BIGINT) AS account_count, sum(balance) AS balance FROM accounts GROUP BY branch_id),
t AS (SELECT sum(account_count) AS n, sum(balance) AS total FROM g)
SELECT branch_id, account_count, (CAST(account_count AS DOUBLE) * 100.0) / NULLIF(CAST(t.n AS DOUBLE), 0) AS account_share_pct,
       (CAST(balance AS DOUBLE) * 100.0) / NULLIF(CAST(t.total AS DOUBLE), 0) AS balance_share_pct
FROM g, t
) q1
UNION ALL
SELECT 'dash_employees_by_branch' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH g AS (SELECT branch_id, CAST(count(*) AS BIGINT) AS employee_count FROM employees GROUP BY branch_id)
SELECT branch_id, employee_count, (CAST(employee_count AS DOUBLE) * 100.0) / NULLIF(CAST((SELECT sum(employee_count) FROM g) AS DOUBLE), 0) AS employee_share_pct
FROM g
) q2
UNION ALL
SELECT 'dash_accounts_per_branch' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT b.branch_id, b.state, b.city, CAST(coalesce(a.n, 0) AS BIGINT) AS account_count
FROM branches b LEFT JOIN (SELECT branch_id, count(*) AS n FROM accounts GROUP BY branch_id) a ON a.branch_id = b.branch_id
) q3
UNION ALL
SELECT 'dash_staffing_ratios' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT branch_id, employee_count, account_count, (CAST(employee_count AS DOUBLE) * 100.0) / NULLIF(CAST(account_count AS DOUBLE), 0) AS employees_per_100_accounts
FROM (
SELECT b.branch_id, e.employee_count, a.account_count,
       CAST(a.account_count AS DOUBLE) / NULLIF(CAST(e.employee_count AS DOUBLE), 0) AS accounts_per_employee
FROM branches b
JOIN (SELECT branch_id, CAST(count(*) AS BIGINT) AS employee_count FROM employees GROUP BY branch_id) e ON e.branch_id = b.branch_id
JOIN (SELECT branch_id, CAST(count(*) AS BIGINT) AS account_count FROM accounts GROUP BY branch_id) a ON a.branch_id = b.branch_id) p
) q4
UNION ALL
SELECT 'dash_workload_ranking' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH p AS (
SELECT b.branch_id, e.employee_count, a.account_count,
       CAST(a.account_count AS DOUBLE) / NULLIF(CAST(e.employee_count AS DOUBLE), 0) AS accounts_per_employee
FROM branches b
JOIN (SELECT branch_id, CAST(count(*) AS BIGINT) AS employee_count FROM employees GROUP BY branch_id) e ON e.branch_id = b.branch_id
JOIN (SELECT branch_id, CAST(count(*) AS BIGINT) AS account_count FROM accounts GROUP BY branch_id) a ON a.branch_id = b.branch_id)
SELECT branch_id, accounts_per_employee,
       accounts_per_employee - (SELECT avg(accounts_per_employee) FROM p) AS gap_to_mean,
       CAST(rank() OVER (ORDER BY accounts_per_employee DESC NULLS LAST) AS INTEGER) AS workload_rank
FROM p
) q5
UNION ALL
SELECT 'dash_tenure_vs_default' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH s AS (
WITH j AS (
SELECT t.branch_id, t.employee_count, t.tenure_years, r.default_rate
FROM (
SELECT branch_id, count(employee_id) AS employee_count,
       (CAST(sum(date_diff('day', hire_date, DATE '2026-01-01')) AS DOUBLE)
        / NULLIF(CAST(count(hire_date) AS DOUBLE), 0)) / 365.25 AS tenure_years
FROM employees GROUP BY branch_id) t
JOIN (SELECT branch_id, CAST(round(CAST(CAST((CAST(bad_loans AS DOUBLE) / NULLIF(CAST(loan_count AS DOUBLE), 0)) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS default_rate FROM (
SELECT branch_id, count(loan_id) AS loan_ids, count(status) AS loan_count,
       count(*) FILTER (WHERE lower(rtrim(status)) IN ('defaulted', 'written off')) AS bad_loans
FROM loans GROUP BY branch_id) g) r
  ON r.branch_id = t.branch_id),
m AS (SELECT avg(tenure_years) AS mt, avg(default_rate) AS mr FROM j)
SELECT branch_id, employee_count, tenure_years, default_rate,
       CASE WHEN tenure_years > mt AND default_rate < mr THEN 'Hypothesis Holds'
            WHEN tenure_years < mt AND default_rate >= mr THEN 'Hypothesis Fails'
            ELSE 'Low tenure branch' END AS signal
FROM j, m),
both_known AS (SELECT * FROM s WHERE tenure_years IS NOT NULL AND default_rate IS NOT NULL),
c AS (SELECT covar_samp(tenure_years, default_rate)
             / NULLIF(stddev_samp(tenure_years) * stddev_samp(default_rate), 0) AS correlation FROM both_known)
SELECT branch_id, tenure_years, default_rate, c.correlation FROM s, c
) q6
UNION ALL
SELECT 'dash_role_distribution' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH g AS (SELECT lower(rtrim(role)) AS role_key, min(rtrim(role)) AS role, CAST(count(*) AS BIGINT) AS employee_count,
                  CAST(sum(salary) AS DOUBLE) / NULLIF(CAST(count(salary) AS DOUBLE), 0) AS avg_salary
           FROM employees GROUP BY lower(rtrim(role)))
SELECT role, employee_count, (CAST(employee_count AS DOUBLE) * 100.0) / NULLIF(CAST((SELECT sum(employee_count) FROM g) AS DOUBLE), 0) AS employee_share_pct, avg_salary
FROM g
) q7
UNION ALL
SELECT 'dash_staffing_summary' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT status, CAST(count(*) AS BIGINT) AS branch_count FROM (
WITH p AS (
SELECT b.branch_id, e.employee_count, a.account_count,
       CAST(a.account_count AS DOUBLE) / NULLIF(CAST(e.employee_count AS DOUBLE), 0) AS accounts_per_employee
FROM branches b
JOIN (SELECT branch_id, CAST(count(*) AS BIGINT) AS employee_count FROM employees GROUP BY branch_id) e ON e.branch_id = b.branch_id
JOIN (SELECT branch_id, CAST(count(*) AS BIGINT) AS account_count FROM accounts GROUP BY branch_id) a ON a.branch_id = b.branch_id),
s AS (SELECT avg(accounts_per_employee) AS m, stddev_samp(accounts_per_employee) AS sd FROM p)
SELECT branch_id, accounts_per_employee, m AS mean_ratio, sd AS stddev_ratio,
       CASE WHEN accounts_per_employee > m + sd THEN 'Understaffed'
            WHEN accounts_per_employee < m - sd THEN 'Overstaffed'
            ELSE 'Normal' END AS status
FROM p, s) s GROUP BY status
) q8
UNION ALL
SELECT 'dash_high_risk_branches' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT t.branch_id, b.state, b.city, t.loan_count, t.default_rate
FROM (
WITH g AS (
SELECT branch_id, count(loan_id) AS loan_ids, count(status) AS loan_count,
       count(*) FILTER (WHERE lower(rtrim(status)) IN ('defaulted', 'written off')) AS bad_loans
FROM loans GROUP BY branch_id),
r AS (SELECT branch_id, loan_ids, loan_count, CAST(round(CAST(CAST((CAST(bad_loans AS DOUBLE) / NULLIF(CAST(loan_count AS DOUBLE), 0)) * 100.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS default_rate FROM g)
SELECT branch_id, CAST(loan_count AS BIGINT) AS loan_count, default_rate
FROM r WHERE loan_ids >= 101
ORDER BY default_rate DESC NULLS LAST, branch_id ASC NULLS FIRST
LIMIT 5) t LEFT JOIN branches b ON b.branch_id = t.branch_id
) q9
UNION ALL
SELECT 'dash_loan_portfolio' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT branch_id, CAST(count(*) AS BIGINT) AS loan_count, CAST(sum(loan_amount) AS DECIMAL(28, 2)) AS loan_total,
       CAST(coalesce(sum(loan_amount) FILTER (WHERE lower(rtrim(status)) = 'active'), 0) AS DECIMAL(28, 2)) AS active_total
FROM loans GROUP BY branch_id
) q10
UNION ALL
SELECT 'dash_milestone_branches' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT b.branch_id, m.branch_id IS NOT NULL AS crossed, m.crossing_date, m.cumulative_amount
FROM branches b LEFT JOIN (
WITH known_loans AS (SELECT * FROM loans WHERE branch_id IN (SELECT branch_id FROM branches)),
days AS (
SELECT branch_id, start_date, day_total,
       sum(day_total) OVER (PARTITION BY branch_id ORDER BY start_date ASC NULLS FIRST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
FROM (SELECT branch_id, start_date, sum(loan_amount) AS day_total FROM known_loans GROUP BY branch_id, start_date) d),
over AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY running ASC, start_date ASC NULLS FIRST) AS rn
         FROM days WHERE running > 50000000)
SELECT branch_id, CAST(running AS DECIMAL(28, 2)) AS cumulative_amount, start_date AS crossing_date
FROM over WHERE rn = 1) m ON m.branch_id = b.branch_id
) q11
UNION ALL
SELECT 'dash_performance_ranking' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH m_accounts AS (SELECT branch_id, count(account_id) AS x FROM accounts GROUP BY branch_id),
s_accounts AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT CAST(sum(x) // count(x) AS DOUBLE) FROM m_accounts))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_accounts), 0) AS z_accounts
           FROM m_accounts),
m_loans AS (SELECT branch_id, CAST(sum(loan_amount) AS DECIMAL(28, 2)) AS x FROM loans GROUP BY branch_id),
s_loans AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT avg(CAST(x AS DOUBLE)) FROM m_loans))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_loans), 0) AS z_loans
           FROM m_loans),
m_satisfaction AS (SELECT branch_id, avg_satisfaction AS x FROM (
SELECT p.branch_id, CAST(count(*) AS BIGINT) AS ticket_count, CAST(sum(t.satisfaction_score) AS DOUBLE) / NULLIF(CAST(count(t.satisfaction_score) AS DOUBLE), 0) AS avg_satisfaction
FROM support_tickets t JOIN (
SELECT customer_id, account_id, branch_id, open_date FROM (
  SELECT a.*, row_number() OVER (PARTITION BY customer_id ORDER BY open_date ASC NULLS FIRST, account_id ASC) AS rn
  FROM accounts a WHERE customer_id IN (SELECT customer_id FROM customers)
) ranked WHERE rn = 1) p ON p.customer_id = t.customer_id
GROUP BY p.branch_id) s),
s_satisfaction AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT avg(CAST(x AS DOUBLE)) FROM m_satisfaction))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_satisfaction), 0) AS z_satisfaction
           FROM m_satisfaction),
m_default AS (SELECT branch_id, (CAST(count(*) FILTER (WHERE lower(rtrim(status)) IN ('defaulted', 'written off')) AS DOUBLE) * 100.0) / NULLIF(CAST(count(loan_id) AS DOUBLE), 0) AS x FROM loans GROUP BY branch_id),
s_default AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT avg(CAST(x AS DOUBLE)) FROM m_default))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_default), 0) AS z_default
           FROM m_default),
m_fraud AS (SELECT branch_id, fraud_rate AS x FROM (
SELECT a.branch_id, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(count(*) FILTER (WHERE ct.is_fraud = 1) AS BIGINT) AS flagged,
       (CAST(count(*) FILTER (WHERE ct.is_fraud = 1) AS DOUBLE) * 100.0) / NULLIF(CAST(count(ct.is_fraud) AS DOUBLE), 0) AS fraud_rate
FROM card_transactions ct
LEFT JOIN cards c ON c.card_id = ct.card_id
LEFT JOIN accounts a ON a.account_id = c.account_id
GROUP BY a.branch_id) f),
s_fraud AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT avg(CAST(x AS DOUBLE)) FROM m_fraud))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_fraud), 0) AS z_fraud
           FROM m_fraud),
scored AS (
  SELECT a.branch_id, z_accounts, z_loans, z_satisfaction, z_default, z_fraud,
         z_accounts + z_loans + z_satisfaction - z_default - z_fraud AS final_score
  FROM s_accounts a
  JOIN s_loans l ON l.branch_id = a.branch_id
  JOIN s_satisfaction s ON s.branch_id = a.branch_id
  JOIN s_default d ON d.branch_id = a.branch_id
  JOIN s_fraud f ON f.branch_id = a.branch_id
  WHERE a.branch_id IS NOT NULL)
SELECT branch_id, final_score, CAST(rank() OVER (ORDER BY final_score DESC) AS INTEGER) AS score_rank
FROM scored WHERE final_score IS NOT NULL
) q12
UNION ALL
SELECT 'dash_risk_indicators' AS dataset_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH m_accounts AS (SELECT branch_id, count(account_id) AS x FROM accounts GROUP BY branch_id),
s_accounts AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT CAST(sum(x) // count(x) AS DOUBLE) FROM m_accounts))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_accounts), 0) AS z_accounts
           FROM m_accounts),
m_loans AS (SELECT branch_id, CAST(sum(loan_amount) AS DECIMAL(28, 2)) AS x FROM loans GROUP BY branch_id),
s_loans AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT avg(CAST(x AS DOUBLE)) FROM m_loans))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_loans), 0) AS z_loans
           FROM m_loans),
m_satisfaction AS (SELECT branch_id, avg_satisfaction AS x FROM (
SELECT p.branch_id, CAST(count(*) AS BIGINT) AS ticket_count, CAST(sum(t.satisfaction_score) AS DOUBLE) / NULLIF(CAST(count(t.satisfaction_score) AS DOUBLE), 0) AS avg_satisfaction
FROM support_tickets t JOIN (
SELECT customer_id, account_id, branch_id, open_date FROM (
  SELECT a.*, row_number() OVER (PARTITION BY customer_id ORDER BY open_date ASC NULLS FIRST, account_id ASC) AS rn
  FROM accounts a WHERE customer_id IN (SELECT customer_id FROM customers)
) ranked WHERE rn = 1) p ON p.customer_id = t.customer_id
GROUP BY p.branch_id) s),
s_satisfaction AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT avg(CAST(x AS DOUBLE)) FROM m_satisfaction))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_satisfaction), 0) AS z_satisfaction
           FROM m_satisfaction),
m_default AS (SELECT branch_id, (CAST(count(*) FILTER (WHERE lower(rtrim(status)) IN ('defaulted', 'written off')) AS DOUBLE) * 100.0) / NULLIF(CAST(count(loan_id) AS DOUBLE), 0) AS x FROM loans GROUP BY branch_id),
s_default AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT avg(CAST(x AS DOUBLE)) FROM m_default))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_default), 0) AS z_default
           FROM m_default),
m_fraud AS (SELECT branch_id, fraud_rate AS x FROM (
SELECT a.branch_id, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(count(*) FILTER (WHERE ct.is_fraud = 1) AS BIGINT) AS flagged,
       (CAST(count(*) FILTER (WHERE ct.is_fraud = 1) AS DOUBLE) * 100.0) / NULLIF(CAST(count(ct.is_fraud) AS DOUBLE), 0) AS fraud_rate
FROM card_transactions ct
LEFT JOIN cards c ON c.card_id = ct.card_id
LEFT JOIN accounts a ON a.account_id = c.account_id
GROUP BY a.branch_id) f),
s_fraud AS (SELECT branch_id, (CAST(x AS DOUBLE) - (SELECT avg(CAST(x AS DOUBLE)) FROM m_fraud))
                  / NULLIF((SELECT stddev_samp(CAST(x AS DOUBLE)) FROM m_fraud), 0) AS z_fraud
           FROM m_fraud),
scored AS (
  SELECT a.branch_id, z_accounts, z_loans, z_satisfaction, z_default, z_fraud,
         z_accounts + z_loans + z_satisfaction - z_default - z_fraud AS final_score
  FROM s_accounts a
  JOIN s_loans l ON l.branch_id = a.branch_id
  JOIN s_satisfaction s ON s.branch_id = a.branch_id
  JOIN s_default d ON d.branch_id = a.branch_id
  JOIN s_fraud f ON f.branch_id = a.branch_id
  WHERE a.branch_id IS NOT NULL),
dr AS (SELECT branch_id, (CAST(count(*) FILTER (WHERE lower(rtrim(status)) IN ('defaulted', 'written off')) AS DOUBLE) * 100.0) / NULLIF(CAST(count(status) AS DOUBLE), 0) AS default_rate FROM loans GROUP BY branch_id),
fr AS (
SELECT a.branch_id, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(count(*) FILTER (WHERE ct.is_fraud = 1) AS BIGINT) AS flagged,
       (CAST(count(*) FILTER (WHERE ct.is_fraud = 1) AS DOUBLE) * 100.0) / NULLIF(CAST(count(ct.is_fraud) AS DOUBLE), 0) AS fraud_rate
FROM card_transactions ct
LEFT JOIN cards c ON c.card_id = ct.card_id
LEFT JOIN accounts a ON a.account_id = c.account_id
GROUP BY a.branch_id),
sa AS (
SELECT p.branch_id, CAST(count(*) AS BIGINT) AS ticket_count, CAST(sum(t.satisfaction_score) AS DOUBLE) / NULLIF(CAST(count(t.satisfaction_score) AS DOUBLE), 0) AS avg_satisfaction
FROM support_tickets t JOIN (
SELECT customer_id, account_id, branch_id, open_date FROM (
  SELECT a.*, row_number() OVER (PARTITION BY customer_id ORDER BY open_date ASC NULLS FIRST, account_id ASC) AS rn
  FROM accounts a WHERE customer_id IN (SELECT customer_id FROM customers)
) ranked WHERE rn = 1) p ON p.customer_id = t.customer_id
GROUP BY p.branch_id)
SELECT b.branch_id, dr.default_rate, fr.fraud_rate, sa.avg_satisfaction, sc.final_score
FROM branches b
LEFT JOIN dr ON dr.branch_id = b.branch_id
LEFT JOIN fr ON fr.branch_id = b.branch_id
LEFT JOIN sa ON sa.branch_id = b.branch_id
LEFT JOIN scored sc ON sc.branch_id = b.branch_id
) q13
