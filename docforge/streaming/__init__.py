"""Structured Streaming jobs that keep the collections current as source rows arrive."""
