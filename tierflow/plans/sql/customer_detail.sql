-- Orders, revenue and revenue per distinct customer for each (name, email) (DuckDB).
SELECT customer_name, email, CAST(sum(total_orders) AS BIGINT) AS total_orders,
  CAST(sum(total_amount) AS BIGINT) AS total_revenue,
  CAST(sum(total_amount) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer
FROM sales_with_customer GROUP BY customer_name, email
