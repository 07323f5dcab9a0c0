-- Monthly revenue per loyalty tier of the customer's newest record (DuckDB).
WITH tiers AS (
  SELECT c.customer_id, max(t.loyalty_tier) AS loyalty_tier
  FROM silver_customers c JOIN typed_customers t ON c.customer_id = t.customer_id
    AND c.customer_name IS NOT DISTINCT FROM t.customer_name AND c.date_of_birth IS NOT DISTINCT FROM t.date_of_birth
    AND c.email IS NOT DISTINCT FROM t.email AND c.member_since IS NOT DISTINCT FROM t.member_since
    AND c.telephone IS NOT DISTINCT FROM t.telephone AND c.created_timestamp IS NOT DISTINCT FROM t.created_timestamp
  GROUP BY 1
)
SELECT transaction_month, loyalty_tier, CAST(sum(total_amount) AS BIGINT) AS total_revenue,
  count(DISTINCT customer_id) AS active_customers
FROM gold_order_summary_monthly LEFT JOIN tiers USING (customer_id) GROUP BY 1, 2
