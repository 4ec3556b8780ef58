"""Reusable DataFrame operators: deduplication, series neighbours, positions."""
