"""Column expressions. All of them run in the JVM and ignore the session time zone."""
