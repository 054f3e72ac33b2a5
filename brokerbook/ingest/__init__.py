"""Loaders that validate input, quarantine invalid rows with failure reasons, insert new rows and are safe to rerun."""
