-- First and second word of each customer name, each capitalised, joined by a space (DuckDB).
WITH w AS (SELECT customer_id, string_split_regex(trim(customer_name), ' +') AS parts FROM silver_customers)
SELECT customer_id,
  CASE WHEN parts[1] IS NOT NULL AND parts[2] IS NOT NULL
       THEN upper(parts[1][1]) || lower(parts[1][2:]) || ' ' || upper(parts[2][1]) || lower(parts[2][2:]) END AS full_name
FROM w
