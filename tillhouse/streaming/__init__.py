"""Structured Streaming jobs that update tables as files land between daily runs."""
