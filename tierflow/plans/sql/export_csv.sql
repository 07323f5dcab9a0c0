-- The monthly summary as text fields, NULL kept as NULL (DuckDB).
SELECT CAST(customer_id AS VARCHAR) AS customer_id, transaction_month, CAST(total_orders AS VARCHAR) AS total_orders,
  CAST(total_items AS VARCHAR) AS total_items, CAST(total_amount AS VARCHAR) AS total_amount
FROM gold_order_summary_monthly
