-- Monthly summary rows left-joined to the customer address table (DuckDB).
SELECT s.customer_id, s.transaction_month, s.total_orders, s.total_items, s.total_amount,
  ca.customer_name, ca.date_of_birth, ca.email, ca.telephone,
  ca.shipping_address_line_1, ca.shipping_city, ca.shipping_state, ca.shipping_postcode,
  ca.billing_address_line_1, ca.billing_city, ca.billing_state, ca.billing_postcode
FROM gold_order_summary_monthly s LEFT JOIN gold_customer_address ca ON s.customer_id = ca.customer_id
