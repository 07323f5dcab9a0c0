-- Rows landed more than 30 days after their event time, per feed and UTC landing month (DuckDB).
WITH events AS (
  SELECT 'customer_feed' AS feed, landed_at, created_timestamp AS t FROM customer_feed
  UNION ALL SELECT 'payment_feed', landed_at, payment_date FROM payment_feed
  UNION ALL SELECT 'refund_feed', landed_at, refund_timestamp FROM refund_feed
  UNION ALL SELECT 'order_feed', landed_at, CASE WHEN is_object THEN json_extract_string(CASE WHEN is_object THEN doc END, '$.transaction_timestamp') END
  FROM order_documents
), delays AS (
  SELECT feed, strftime(timezone('UTC', landed_at), '%Y-%m') AS landing_month,
    (epoch_us(landed_at) - epoch_us(CAST(CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
         THEN try_strptime(regexp_replace(regexp_replace(t, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP) AT TIME ZONE 'UTC')) / 86400e6 AS d
  FROM events
)
SELECT feed, landing_month, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d > 30) AS BIGINT) AS late_rows,
  max(d) AS max_delay_days
FROM delays GROUP BY feed, landing_month
