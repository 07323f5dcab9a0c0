-- Two runs of the suite, a day apart, both kept (DuckDB).
SELECT * FROM dq_suite
UNION ALL
SELECT check_name, layer, table_name, status, row_count, run_timestamp + INTERVAL 1 DAY AS run_timestamp, column_name FROM dq_suite
