-- Revenue per billing state (DuckDB).
SELECT billing_state, CAST(sum(total_amount) AS BIGINT) AS total_revenue FROM sales_with_customer GROUP BY billing_state
