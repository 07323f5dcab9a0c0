-- Newest typed record per customer id (DuckDB).
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY created_timestamp DESC NULLS LAST, customer_name DESC NULLS LAST, date_of_birth DESC NULLS LAST,
             email DESC NULLS LAST, member_since DESC NULLS LAST, telephone DESC NULLS LAST) AS rn
  FROM typed_customers WHERE customer_id IS NOT NULL
)
SELECT customer_id, customer_name, date_of_birth, email, member_since, telephone, created_timestamp
FROM ranked WHERE rn = 1
