"""Column expressions built entirely from native Spark functions, so they run in the JVM."""
