"""Models trained on login logs and user requests."""
