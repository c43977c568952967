"""Column expressions for timestamps, numbers, JSON and vectors. All of them run inside the JVM."""
