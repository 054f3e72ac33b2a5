"""Reports and analyses implemented as DataFrame transformations.

Each has a `run_` entry point that reads its input tables from a store. Each package's `sql` module provides the
equivalent queries in plain SQL.
"""
