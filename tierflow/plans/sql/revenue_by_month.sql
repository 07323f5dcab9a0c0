-- Revenue per month keyed by its first day; the NULL month is one row (DuckDB).
SELECT CAST(strptime(transaction_month || '-01', '%Y-%m-%d') AS DATE) AS month_start,
  CAST(sum(total_amount) AS BIGINT) AS total_revenue
FROM gold_order_summary_monthly GROUP BY 1
