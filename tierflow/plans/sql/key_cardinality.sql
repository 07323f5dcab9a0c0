-- Rows against distinct non-NULL keys of each feed's natural key (DuckDB).
SELECT 'customer_feed' AS table_name, 'customer_id' AS key_column, CAST(count(customer_id) AS BIGINT) AS row_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_keys FROM customer_feed
UNION ALL
SELECT 'address_feed' AS table_name, 'customer_id' AS key_column, CAST(count(customer_id) AS BIGINT) AS row_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_keys FROM address_feed
UNION ALL
SELECT 'payment_feed' AS table_name, 'payment_id' AS key_column, CAST(count(payment_id) AS BIGINT) AS row_count, CAST(count(DISTINCT payment_id) AS BIGINT) AS distinct_keys FROM payment_feed
UNION ALL
SELECT 'refund_feed' AS table_name, 'refund_id' AS key_column, CAST(count(refund_id) AS BIGINT) AS row_count, CAST(count(DISTINCT refund_id) AS BIGINT) AS distinct_keys FROM refund_feed
UNION ALL
SELECT 'card_files' AS table_name, 'path' AS key_column, CAST(count(path) AS BIGINT) AS row_count, CAST(count(DISTINCT path) AS BIGINT) AS distinct_keys FROM card_files
