-- Loaded payment codes decoded from their trimmed integer reading (DuckDB).
SELECT payment_id, nullif(payment_status, '') AS payment_status_code,
  CASE CASE WHEN regexp_full_match(trim(payment_status), '[+-]?[0-9]+') THEN TRY_CAST(trim(payment_status) AS BIGINT) END
    WHEN 1 THEN 'Success' WHEN 2 THEN 'Pending' WHEN 3 THEN 'Cancelled' WHEN 4 THEN 'Failed' END AS payment_status
FROM payment_feed
