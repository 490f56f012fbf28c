"""Structured Streaming jobs that incrementally update tables as blocks arrive."""
