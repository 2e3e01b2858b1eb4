"""Column expressions: business measures, the estimate rule and statistics."""
