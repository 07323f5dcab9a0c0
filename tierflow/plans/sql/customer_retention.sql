-- Customers of each first-purchase month who buy again in later months (DuckDB).
WITH active AS (
  SELECT customer_id, CAST(transaction_month || '-01' AS DATE) AS month
  FROM gold_order_summary_monthly WHERE customer_id IS NOT NULL AND transaction_month IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(month) AS cohort FROM active GROUP BY 1
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month) AS months_since, cohort_size,
  count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
