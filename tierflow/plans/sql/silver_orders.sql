-- One row per distinct item of each parseable order line (DuckDB).
WITH parsed AS (
  SELECT line_id, json_transform(CASE WHEN is_object THEN doc END, '{"customer_id":"VARCHAR","items":["JSON"],"order_id":"VARCHAR","order_status":"VARCHAR","payment_method":"VARCHAR","total_amount":"VARCHAR","transaction_timestamp":"VARCHAR"}') AS o
  FROM order_documents WHERE is_object
), items AS (
  SELECT line_id, o, unnest(o.items) AS item FROM parsed
), flat AS (
  SELECT line_id,
    o.order_id AS order_id_text, o.order_status AS order_status, o.payment_method AS payment_method,
    o.total_amount AS total_amount_text, o.transaction_timestamp AS ts_text, o.customer_id AS customer_id_text,
    json_extract_string(item, '$.item_id') AS item_id_text, json_extract_string(item, '$.name') AS name,
    json_extract_string(item, '$.price') AS price_text, json_extract_string(item, '$.quantity') AS quantity_text,
    json_extract_string(item, '$.category') AS category,
    json_extract_string(item, '$.details.brand') AS brand, json_extract_string(item, '$.details.color') AS color
  FROM items
)
SELECT order_id, order_status, payment_method, total_amount, transaction_timestamp, customer_id,
  item_id, name, price, quantity, category, brand, color
FROM (SELECT DISTINCT line_id,
  CASE WHEN regexp_full_match(order_id_text, '-?[0-9]+') THEN TRY_CAST(order_id_text AS BIGINT) END AS order_id,
  order_status, payment_method,
  CASE WHEN regexp_full_match(total_amount_text, '-?[0-9]+') THEN TRY_CAST(total_amount_text AS BIGINT) END AS total_amount,
  CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
       THEN try_strptime(regexp_replace(regexp_replace(ts_text, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S') END AS transaction_timestamp,
  CASE WHEN regexp_full_match(customer_id_text, '-?[0-9]+') THEN TRY_CAST(customer_id_text AS BIGINT) END AS customer_id,
  CASE WHEN regexp_full_match(item_id_text, '-?[0-9]+') THEN TRY_CAST(item_id_text AS BIGINT) END AS item_id,
  name,
  CASE WHEN regexp_full_match(price_text, '-?[0-9]+') THEN TRY_CAST(price_text AS BIGINT) END AS price,
  CASE WHEN regexp_full_match(quantity_text, '-?[0-9]+') THEN TRY_CAST(quantity_text AS BIGINT) END AS quantity,
  category, brand, color
FROM flat)
