"""Column expressions for the feed's text. All run in the JVM and return null on invalid input instead of raising."""
