"""Column expressions for time bucketing, trade metrics and feed JSON parsing."""
