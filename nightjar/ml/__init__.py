"""Anomaly and classification models trained and applied as Spark jobs."""
