"""Data sources and sinks: Parquet stores, CSV exports, exchange rate responses and relational databases."""
