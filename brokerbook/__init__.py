"""Load, validate and report on a retail broker's book with Apache Spark."""

__version__ = "0.1.0"
