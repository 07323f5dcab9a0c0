-- Card files keyed by the digits of '<digits>.png', bytes unchanged (DuckDB).
SELECT regexp_extract(path, '/([0-9]+)\.png$', 1) AS customer_id, content AS membership_card FROM card_files
