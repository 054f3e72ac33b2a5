"""Customer portfolios: positions, valuations and returns."""
