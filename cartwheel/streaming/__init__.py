"""Structured Streaming forms of the load and of the current-state tables."""
