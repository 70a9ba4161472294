"""Column expressions that run in the JVM and compose with any Spark query."""
