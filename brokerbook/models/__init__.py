"""Persisted models trained on trade data: segmentation, churn prediction, recommendations and anomaly detection."""
