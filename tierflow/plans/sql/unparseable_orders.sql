-- Order lines that are not one JSON object after the date repair (DuckDB).
SELECT value, source_file FROM order_documents WHERE NOT is_object
