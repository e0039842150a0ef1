"""Structured Streaming jobs that keep the statistics current."""
