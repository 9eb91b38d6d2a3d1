"""Structured Streaming jobs over the viewing event log."""
