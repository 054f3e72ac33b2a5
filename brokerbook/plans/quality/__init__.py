"""Read-only data quality audits of raw files, exchange rate responses, feeds and stored trades."""
