"""Structured Streaming jobs that keep silver tables current as raw rows arrive."""
