"""Column expressions that return null on malformed input instead of raising."""
