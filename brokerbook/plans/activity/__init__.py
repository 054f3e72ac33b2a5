"""Trading activity: dashboard datasets, customer behaviour and sketch-based estimates."""
