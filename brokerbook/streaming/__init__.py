"""Structured Streaming jobs over directories of incoming Parquet files.

No job uses a watermark, because late trades and prices must never be dropped. Each `start_` function returns a running
query. Each `run_` function replays a stored table through that query, restarting it for every delivery.
"""
