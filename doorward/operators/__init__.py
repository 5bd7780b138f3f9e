"""Batch DataFrame implementations of the account service's per-request operations."""
