"""Reusable DataFrame patterns that are resistant to data skew."""
