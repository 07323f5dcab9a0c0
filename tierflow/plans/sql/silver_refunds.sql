-- Refunds typed as loaded, time split in UTC, reason split at ':' (DuckDB).
WITH loaded AS (
  SELECT refund_id, payment_id,
    CASE WHEN regexp_full_match(refund_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
         THEN try_strptime(regexp_replace(regexp_replace(refund_timestamp, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S') END AS refund_timestamp,
    TRY_CAST(round(TRY_CAST(CAST(refund_amount AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(10,2)) AS refund_amount,
    nullif(refund_reason, '') AS refund_reason
  FROM refund_feed
)
SELECT refund_id, payment_id, CAST(refund_timestamp AS DATE) AS refund_date, strftime(refund_timestamp, '%H:%M:%S') AS refund_time,
  refund_amount,
  string_split(refund_reason, ':')[1] AS refund_reason,
  string_split(refund_reason, ':')[2] AS refund_source
FROM loaded
