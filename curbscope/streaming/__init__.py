"""Structured Streaming jobs that keep report tables current."""
