"""Restartable Structured Streaming versions of the batch operators, with exactly-once semantics."""
