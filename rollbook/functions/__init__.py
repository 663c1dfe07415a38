"""Column expressions built from native Spark functions; all are evaluated in the JVM."""
