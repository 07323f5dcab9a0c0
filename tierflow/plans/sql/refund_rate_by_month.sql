-- Refunds of each month against its successful payments (DuckDB).
WITH amounts AS (
  SELECT payment_id, TRY_CAST(round(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(10,2)) AS amount
  FROM payment_amount_feed WHERE payment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY landed_at DESC, payment_amount_feed.amount DESC NULLS LAST) = 1
), paid AS (
  SELECT strftime(payment_date, '%Y-%m') AS month, count(*) AS n, sum(amount) AS total
  FROM (SELECT DISTINCT * FROM silver_payments) LEFT JOIN amounts USING (payment_id)
  WHERE payment_status = 'Success' GROUP BY 1
), refunded AS (
  SELECT strftime(refund_date, '%Y-%m') AS month, count(*) AS n, sum(refund_amount) AS total
  FROM (SELECT DISTINCT * FROM silver_refunds) GROUP BY 1
), months AS (
  SELECT coalesce(p.month, r.month) AS month, coalesce(p.n, 0) AS payment_count, coalesce(p.total, 0) AS paid_amount,
    coalesce(r.n, 0) AS refund_count, coalesce(r.total, 0) AS refunded_amount
  FROM paid p FULL JOIN refunded r ON p.month IS NOT DISTINCT FROM r.month
)
SELECT *, paid_amount - refunded_amount AS net_amount, refund_count / nullif(payment_count, 0) AS refund_count_rate,
  CAST(refunded_amount AS DOUBLE) / nullif(CAST(paid_amount AS DOUBLE), 0) AS refund_amount_rate
FROM months
