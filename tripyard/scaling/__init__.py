"""Skew-resistant joins, window calculations and percentiles."""
