"""Spark ML models trained on historical distribution network data."""
