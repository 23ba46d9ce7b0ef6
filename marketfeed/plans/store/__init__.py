"""Table layout, lookups, summaries, data quality checks and maintenance for stored trades and forecasts."""
