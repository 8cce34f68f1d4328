"""Summaries and rankings over the raw, curated and indicator tables."""
