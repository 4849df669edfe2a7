"""Column expressions. All are built-in Spark functions, so rows never leave the JVM."""
