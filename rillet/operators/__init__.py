"""DataFrame operators: windows, joins, count triggers, running aggregates, skew handling, topic and memory roll-ups."""
