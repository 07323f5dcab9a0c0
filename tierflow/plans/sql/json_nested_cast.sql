-- order_id as BIGINT and items[0].item_id as INTEGER; non-integral or out-of-range values are NULL (DuckDB).
WITH t AS (
  SELECT json_extract_string(CASE WHEN is_object THEN doc END, '$.order_id') AS oid,
         json_extract_string(CASE WHEN is_object THEN doc END, '$.items[0].item_id') AS iid
  FROM order_documents
)
SELECT CASE WHEN regexp_full_match(oid, '-?[0-9]+') THEN TRY_CAST(oid AS BIGINT) END AS order_id,
       CASE WHEN regexp_full_match(iid, '-?[0-9]+') THEN TRY_CAST(iid AS INTEGER) END AS first_item_id
FROM t
