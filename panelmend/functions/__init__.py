"""Row-wise Column expressions that are evaluated in the JVM."""
