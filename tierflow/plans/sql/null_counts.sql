-- Row and NULL counts of every customer_feed column (DuckDB).
SELECT 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(customer_id) AS BIGINT) AS null_count FROM customer_feed
UNION ALL
SELECT 'customer_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(customer_name) AS BIGINT) AS null_count FROM customer_feed
UNION ALL
SELECT 'date_of_birth' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(date_of_birth) AS BIGINT) AS null_count FROM customer_feed
UNION ALL
SELECT 'email' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(email) AS BIGINT) AS null_count FROM customer_feed
UNION ALL
SELECT 'member_since' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(member_since) AS BIGINT) AS null_count FROM customer_feed
UNION ALL
SELECT 'telephone' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(telephone) AS BIGINT) AS null_count FROM customer_feed
UNION ALL
SELECT 'created_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(created_timestamp) AS BIGINT) AS null_count FROM customer_feed
UNION ALL
SELECT 'loyalty_tier' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(loyalty_tier) AS BIGINT) AS null_count FROM customer_feed
UNION ALL
SELECT 'source_file' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(source_file) AS BIGINT) AS null_count FROM customer_feed
UNION ALL
SELECT 'landed_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(landed_at) AS BIGINT) AS null_count FROM customer_feed
