"""Batch jobs.  Each public job takes ``(spark, tables_dir)`` and returns its result as a DataFrame."""
