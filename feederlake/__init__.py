"""Outage, asset-health and revenue-loss analytics for electricity distribution, on Spark."""

__version__ = "0.1.0"
