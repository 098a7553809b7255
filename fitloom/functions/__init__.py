"""Column expressions that are evaluated in the JVM and do not trigger Spark jobs."""
