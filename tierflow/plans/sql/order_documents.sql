-- Every order line after the date repair, with a line number and whether it is one JSON object (DuckDB).
WITH repaired AS (
  SELECT row_number() OVER () AS line_id, value, source_file, landed_at,
         regexp_replace(value, '"order_date":\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', '"order_date": "\1"', 'g') AS doc
  FROM order_feed
)
SELECT line_id, value, source_file, landed_at, doc,
       CASE WHEN json_valid(doc) THEN json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT' ELSE false END AS is_object
FROM repaired
