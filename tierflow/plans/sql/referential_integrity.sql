-- Referencing silver rows whose key finds no row in the referenced silver table (DuckDB).
WITH address_ids AS (
  SELECT CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id
  FROM silver_addresses
)
SELECT 'addresses' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table, 'customer_id' AS parent_column,
  CAST(count(customer_id) AS BIGINT) AS child_rows,
  CAST(count(customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM silver_customers)) AS BIGINT) AS orphan_rows
FROM address_ids
UNION ALL
SELECT 'payments', 'customer_id', 'customers', 'customer_id', CAST(count(customer_id) AS BIGINT),
  CAST(count(customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM silver_customers)) AS BIGINT)
FROM silver_payments
UNION ALL
SELECT 'refunds', 'payment_id', 'payments', 'payment_id', CAST(count(payment_id) AS BIGINT),
  CAST(count(payment_id) FILTER (WHERE payment_id NOT IN (SELECT payment_id FROM silver_payments WHERE payment_id IS NOT NULL)) AS BIGINT)
FROM silver_refunds
UNION ALL
SELECT 'order_summary_monthly', 'customer_id', 'customers', 'customer_id', CAST(count(customer_id) AS BIGINT),
  CAST(count(customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM silver_customers)) AS BIGINT)
FROM gold_order_summary_monthly
