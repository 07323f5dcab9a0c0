-- The failed checks of one run (DuckDB).
SELECT * FROM dq_suite WHERE status = 'FAIL'
