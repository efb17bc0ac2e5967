"""Structured Streaming jobs that incrementally update tables as release lines and document writes arrive."""
