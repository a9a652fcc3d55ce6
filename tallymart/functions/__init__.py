"""Column expressions for dates, text, money and report measures. All run inside the JVM."""
