-- Customers cleaned per landing wave; the later wave replaces matching ids whole (DuckDB).
WITH typed AS (
  SELECT landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' AS early,
    CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
    customer_name,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_birth AS DATE) END AS date_of_birth,
    email,
    CASE WHEN regexp_full_match(member_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(member_since AS DATE) END AS member_since,
    telephone,
    CASE WHEN regexp_full_match(created_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
         THEN try_strptime(regexp_replace(regexp_replace(created_timestamp, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S') END AS created_timestamp
  FROM customer_feed
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY early, customer_id
    ORDER BY created_timestamp DESC NULLS LAST, customer_name DESC NULLS LAST, date_of_birth DESC NULLS LAST,
             email DESC NULLS LAST, member_since DESC NULLS LAST, telephone DESC NULLS LAST) AS rn
  FROM typed WHERE customer_id IS NOT NULL
), waves AS (SELECT * FROM ranked WHERE rn = 1)
SELECT customer_id, customer_name, date_of_birth, email, member_since, telephone, created_timestamp FROM waves WHERE NOT early
UNION ALL
SELECT customer_id, customer_name, date_of_birth, email, member_since, telephone, created_timestamp FROM waves w
WHERE early AND NOT EXISTS (SELECT 1 FROM waves u WHERE NOT u.early AND u.customer_id = w.customer_id)
