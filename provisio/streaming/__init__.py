"""Structured Streaming jobs that keep staging tables current as rows arrive."""
