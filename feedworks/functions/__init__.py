"""Column expressions for text, numbers and time. All of them run in the JVM."""
