"""Column expressions: review payload parsing and rendering, metric export rules."""
