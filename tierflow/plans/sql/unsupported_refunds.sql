-- Refunds of unknown or unsuccessful payments, or together higher than the payment (DuckDB).
WITH amounts AS (
  SELECT payment_id, TRY_CAST(round(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(10,2)) AS paid
  FROM payment_amount_feed WHERE payment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY landed_at DESC, payment_amount_feed.amount DESC NULLS LAST) = 1
), claims AS (
  SELECT payment_id, count(*) AS refund_count, coalesce(sum(refund_amount), 0) AS refunded_amount
  FROM (SELECT DISTINCT * FROM silver_refunds) GROUP BY 1
)
SELECT payment_id,
  CASE
    WHEN NOT EXISTS (FROM silver_payments p WHERE p.payment_id = claims.payment_id) THEN 'unknown_payment'
    WHEN NOT EXISTS (FROM silver_payments p WHERE p.payment_id = claims.payment_id AND p.payment_status = 'Success') THEN 'not_paid'
    WHEN refunded_amount > paid THEN 'over_refunded'
  END AS problem,
  refund_count, refunded_amount, paid AS paid_amount
FROM claims LEFT JOIN amounts USING (payment_id)
WHERE problem IS NOT NULL
