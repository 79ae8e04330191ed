"""Column expressions: native Spark SQL functions only, no Python UDFs."""
