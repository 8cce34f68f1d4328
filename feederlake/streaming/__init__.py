"""Structured Streaming ingestion and live monitors."""
