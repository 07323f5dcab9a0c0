-- Every version of each customer record and when it was valid (DuckDB).
WITH single AS (
  SELECT * FROM typed_customers WHERE customer_id IS NOT NULL AND created_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, created_timestamp ORDER BY customer_name DESC NULLS LAST, date_of_birth DESC NULLS LAST,
    email DESC NULLS LAST, member_since DESC NULLS LAST, telephone DESC NULLS LAST, loyalty_tier DESC NULLS LAST) = 1
), compared AS (
  SELECT *, row(customer_name, date_of_birth, email, member_since, telephone, loyalty_tier) AS record,
    lag(record) OVER w AS before, row_number() OVER w AS n
  FROM single WINDOW w AS (PARTITION BY customer_id ORDER BY created_timestamp)
), changed AS (
  SELECT *, lead(created_timestamp) OVER (PARTITION BY customer_id ORDER BY created_timestamp) AS valid_to
  FROM compared WHERE n = 1 OR record IS DISTINCT FROM before
)
SELECT customer_id, created_timestamp AS valid_from, valid_to, valid_to IS NULL AS is_current,
  customer_name, date_of_birth, email, member_since, telephone, loyalty_tier
FROM changed
