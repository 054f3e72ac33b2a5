"""Portfolio performance: statements, daily valuations, rates of return and risk."""
