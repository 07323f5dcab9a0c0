-- Headline figures over the whole monthly summary (DuckDB).
SELECT CAST(sum(total_amount) AS BIGINT) AS total_revenue, CAST(sum(total_orders) AS BIGINT) AS total_orders,
  CAST(sum(total_items) AS BIGINT) AS total_items,
  CAST(sum(total_amount) AS DOUBLE) / nullif(sum(total_orders), 0) AS average_order_value,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
  CAST(sum(total_amount) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer
FROM gold_order_summary_monthly
