"""Table operators: filters, joins, windows and aggregates over hits and requests."""
