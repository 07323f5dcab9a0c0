-- Revenue change against the previous calendar month (DuckDB).
WITH monthly AS (
  SELECT transaction_month, CAST(sum(total_amount) AS BIGINT) AS total_revenue,
    CAST(substr(transaction_month, 1, 4) AS INTEGER) * 12 + CAST(substr(transaction_month, 6, 2) AS INTEGER) AS idx
  FROM gold_order_summary_monthly WHERE transaction_month IS NOT NULL GROUP BY transaction_month
)
SELECT m.transaction_month, m.total_revenue, p.total_revenue AS previous_revenue,
  CAST(m.total_revenue - p.total_revenue AS DOUBLE) / nullif(p.total_revenue, 0) AS revenue_mom
FROM monthly m LEFT JOIN monthly p ON p.idx = m.idx - 1
