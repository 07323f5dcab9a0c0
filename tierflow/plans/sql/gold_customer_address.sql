-- Customers inner-joined to pivoted addresses whose trimmed id text reads as their id (DuckDB).
SELECT c.customer_id, c.customer_name, c.date_of_birth, c.email, c.telephone,
  a.shipping_address_line_1, a.shipping_city, a.shipping_state, a.shipping_postcode,
  a.billing_address_line_1, a.billing_city, a.billing_state, a.billing_postcode
FROM silver_customers c
JOIN silver_addresses a
  ON c.customer_id = CASE WHEN regexp_full_match(trim(a.customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(a.customer_id) AS BIGINT) END
