WITH paid AS (
  SELECT loan_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM loan_payments)
  WHERE coalesce(lower(rtrim(payment_status, ' ')), '') <> 'bounced' AND coalesce(payment_date, DATE '1900-01-01') <= DATE '2025-01-01'
  GROUP BY loan_id
), figures AS (
  SELECT loan_id, branch_id,
    CASE WHEN interest_rate = 0 THEN loan_amount::DOUBLE / term_months
      ELSE loan_amount::DOUBLE * (interest_rate / 1200) / (1 - pow(1 + interest_rate / 1200, -term_months)) END AS instalment,
    CASE WHEN start_date IS NOT NULL AND term_months IS NOT NULL THEN
      len(list_filter(range(1, term_months + 1), lambda k: start_date + to_months(k::INT) <= DATE '2025-01-01')) END::INT AS instalments_due,
    coalesce(paid, 0)::DECIMAL(28, 2) AS amount_paid
  FROM loans LEFT JOIN paid USING (loan_id) WHERE lower(rtrim(status, ' ')) = 'active'
)
SELECT loan_id, branch_id, instalment, instalments_due, instalment * instalments_due AS amount_due, amount_paid,
  instalment * instalments_due - amount_paid::DOUBLE AS arrears
FROM figures
