-- Payments per month and lower-cased method with the method's share of the month (DuckDB).
WITH monthly AS (
  SELECT strftime(payment_date, '%Y-%m') AS payment_month, lower(payment_method) AS payment_method, count(*) AS payments
  FROM silver_payments GROUP BY 1, 2
)
SELECT payment_month, payment_method, CAST(payments AS BIGINT) AS payments,
  payments / sum(payments) OVER (PARTITION BY payment_month) AS share
FROM monthly
