"""Column functions built from native Spark expressions, so rows never leave the JVM."""
