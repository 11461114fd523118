"""Structured Streaming jobs that incrementally update tables as file drops arrive."""
