"""Structured Streaming jobs that keep the panel tables current as rows arrive."""
