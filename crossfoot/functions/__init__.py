"""Column expressions for amounts, Jalali dates and text. All of them run inside the JVM."""
