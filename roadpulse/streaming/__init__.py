"""Structured Streaming jobs. None of them drops late-arriving rows."""
