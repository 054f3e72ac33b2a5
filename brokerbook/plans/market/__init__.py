"""Instruments and indexes: price series, risk, benchmarks and correlations."""
