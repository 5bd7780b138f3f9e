"""Column expressions shared across jobs for text, timestamps, request outcomes and secrets."""
