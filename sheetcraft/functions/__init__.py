"""Column expressions: predicates, text, dates and numbers."""
