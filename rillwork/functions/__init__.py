"""Column expressions for text, numbers, event time and output formatting. All run inside the JVM."""
