"""tierflow: layered retail reporting tables on stock Apache Spark.

Raw landing files become bronze tables (incremental file streams), bronze
becomes typed, de-duplicated silver tables (upsert by key), silver feeds the
gold reporting tables, and data-quality checks are logged to an audit table.
Every step is a DataFrame / Spark SQL plan; nothing is collected to the driver
except schemas, file paths and the one-row results of checks.
"""

__version__ = "0.1.0"
