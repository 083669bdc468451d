"""Structured Streaming jobs that incrementally update tables as transfers arrive."""
