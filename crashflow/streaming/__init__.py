"""Structured Streaming jobs: each keeps a batch operator current as rows arrive."""
