-- Top-level order fields of each repaired line as text; NULL for lines that are not one object (DuckDB).
SELECT CASE WHEN is_object THEN json_extract_string(CASE WHEN is_object THEN doc END, '$.order_id') END AS order_id,
       CASE WHEN is_object THEN json_extract_string(CASE WHEN is_object THEN doc END, '$.customer_id') END AS customer_id,
       CASE WHEN is_object THEN json_extract_string(CASE WHEN is_object THEN doc END, '$.order_status') END AS order_status
FROM order_documents
