-- Every customer record with typed fields (DuckDB).
SELECT
  CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
  customer_name,
  CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_birth AS DATE) END AS date_of_birth,
  email,
  CASE WHEN regexp_full_match(member_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(member_since AS DATE) END AS member_since,
  telephone,
  CASE WHEN regexp_full_match(created_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
       THEN try_strptime(regexp_replace(regexp_replace(created_timestamp, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S') END AS created_timestamp,
  loyalty_tier
FROM customer_feed
