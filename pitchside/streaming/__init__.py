"""Structured Streaming jobs that incrementally update tables as pulled rows arrive."""
