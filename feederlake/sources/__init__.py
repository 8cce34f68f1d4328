"""Readers and writers for input tables, message topics and data lake layers."""
