-- Ten customer names with the most revenue (DuckDB).
SELECT customer_name, CAST(sum(total_amount) AS BIGINT) AS total_revenue
FROM sales_with_customer GROUP BY customer_name
ORDER BY total_revenue DESC NULLS LAST, customer_name ASC NULLS LAST LIMIT 10
