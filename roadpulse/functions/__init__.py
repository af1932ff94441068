"""Row-level rules, written as Spark SQL expression strings so that they run inside the JVM."""
