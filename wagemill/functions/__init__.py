"""Column expressions composed of Spark built-in functions, with no per-row Python UDFs."""
