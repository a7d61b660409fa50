"""Column expressions built only from native Spark functions (no Python UDFs)."""
