-- The sixteen standard checks on the silver tables at the fixed run time (DuckDB).
WITH counts AS (
  SELECT 'not_null' AS check_name, 'customers' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS n, false AS recon FROM silver_customers
  UNION ALL SELECT 'not_null', 'payments', 'payment_id', count(*) - count(payment_id), false FROM silver_payments
  UNION ALL SELECT 'not_null', 'refunds', 'refund_id', count(*) - count(refund_id), false FROM silver_refunds
  UNION ALL SELECT 'not_null', 'addresses', 'customer_id', count(*) - count(customer_id), false FROM silver_addresses
  UNION ALL SELECT 'not_null', 'orders', 'order_id', count(*) - count(order_id), false FROM silver_orders
  UNION ALL SELECT 'not_null', 'orders', 'order_status', count(*) - count(order_status), false FROM silver_orders
  UNION ALL SELECT 'not_null', 'refunds', 'refund_source', count(*) - count(refund_source), false FROM silver_refunds
  UNION ALL SELECT 'valid_values', 'payments', 'payment_status',
    count(*) FILTER (WHERE payment_status IS NOT NULL AND payment_status NOT IN ('Success', 'Pending', 'Cancelled', 'Failed')), false FROM silver_payments
  UNION ALL SELECT 'no_duplicates', 'customers', 'customer_id', (SELECT count(*) FROM (SELECT customer_id FROM silver_customers GROUP BY 1 HAVING count(*) > 1)), false
  UNION ALL SELECT 'no_duplicates', 'payments', 'payment_id', (SELECT count(*) FROM (SELECT payment_id FROM silver_payments GROUP BY 1 HAVING count(*) > 1)), false
  UNION ALL SELECT 'no_duplicates', 'refunds', 'refund_id', (SELECT count(*) FROM (SELECT refund_id FROM silver_refunds GROUP BY 1 HAVING count(*) > 1)), false
  UNION ALL SELECT 'no_duplicates', 'addresses', 'customer_id', (SELECT count(*) FROM (SELECT customer_id FROM silver_addresses GROUP BY 1 HAVING count(*) > 1)), false
  UNION ALL SELECT 'no_duplicates', 'orders', 'order_id,item_id', (SELECT count(*) FROM (SELECT order_id, item_id FROM silver_orders GROUP BY 1, 2 HAVING count(*) > 1)), false
  UNION ALL SELECT 'row_count_reconciliation', 'customers', NULL,
    (SELECT count(*) FROM customer_feed WHERE customer_id IS NOT NULL) - (SELECT count(*) FROM silver_customers), true
  UNION ALL SELECT 'row_count_reconciliation', 'payments', NULL, (SELECT count(*) FROM payment_feed) - (SELECT count(*) FROM silver_payments), true
  UNION ALL SELECT 'row_count_reconciliation', 'refunds', NULL, (SELECT count(*) FROM refund_feed) - (SELECT count(*) FROM silver_refunds), true
)
SELECT check_name, 'silver' AS layer, table_name,
  CASE WHEN (recon AND n < 0) OR (NOT recon AND n > 0) THEN 'FAIL' ELSE 'PASS' END AS status,
  CAST(abs(n) AS BIGINT) AS row_count, TIMESTAMP '2026-01-02 03:00:00' AS run_timestamp, column_name
FROM counts
