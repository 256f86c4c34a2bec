"""Structured Streaming jobs that update tables as rows arrive."""
