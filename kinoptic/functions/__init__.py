"""Column helpers composed entirely of built-in Spark expressions, so they run in the JVM."""
