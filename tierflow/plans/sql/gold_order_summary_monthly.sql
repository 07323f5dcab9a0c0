-- Realised orders, items and revenue per customer per UTC month (DuckDB).
SELECT customer_id, strftime(transaction_timestamp, '%Y-%m') AS transaction_month,
  CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
  CAST(sum(quantity) AS BIGINT) AS total_items,
  CAST(sum(quantity * price) AS BIGINT) AS total_amount
FROM silver_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('Cancelled', 'Pending')
GROUP BY 1, 2
