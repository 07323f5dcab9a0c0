-- Pairs of products found in one realised order (DuckDB).
WITH baskets AS (
  SELECT DISTINCT order_id, item_id FROM silver_orders
  WHERE order_status NOT IN ('Cancelled', 'Pending') AND order_id IS NOT NULL AND item_id IS NOT NULL
), items AS (
  SELECT item_id, count(*) AS orders FROM baskets GROUP BY 1
), pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item_id < b.item_id GROUP BY 1, 2
)
SELECT item_a, item_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
  orders_together * CAST((SELECT count(DISTINCT order_id) FROM baskets) AS DOUBLE) / (a.orders * b.orders) AS lift
FROM pairs JOIN items a ON a.item_id = item_a JOIN items b ON b.item_id = item_b
