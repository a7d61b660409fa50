"""Batch jobs. Each public job takes ``(spark, tables_dir)`` plus keyword options
and returns a DataFrame; jobs with a sink also write a catalog table and return
it read back."""
