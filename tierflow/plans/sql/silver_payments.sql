-- Payments typed as loaded, time split in UTC, status decoded from the exact code text (DuckDB).
WITH loaded AS (
  SELECT payment_id, customer_id,
    CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
         THEN try_strptime(regexp_replace(regexp_replace(payment_date, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S') END AS payment_date,
    nullif(payment_status, '') AS payment_status, nullif(payment_method, '') AS payment_method
  FROM payment_feed
)
SELECT payment_id, customer_id, CAST(payment_date AS DATE) AS payment_date, strftime(payment_date, '%H:%M:%S') AS payment_time,
  CASE payment_status WHEN '1' THEN 'Success' WHEN '2' THEN 'Pending' WHEN '3' THEN 'Cancelled' WHEN '4' THEN 'Failed' END AS payment_status,
  payment_method
FROM loaded
