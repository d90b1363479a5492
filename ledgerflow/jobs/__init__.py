"""Runnable jobs. Each takes ``(spark, tables_dir)``, where ``tables_dir`` holds the warehouse
tables as ``<name>.parquet``, and returns the job's result as a DataFrame."""
