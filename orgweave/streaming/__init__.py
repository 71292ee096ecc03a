"""Structured Streaming jobs that keep the graph current from the change feed."""
