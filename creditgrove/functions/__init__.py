"""Column expressions. All run in the JVM and return null for invalid input, regardless of ANSI mode."""
