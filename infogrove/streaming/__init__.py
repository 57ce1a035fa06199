"""Structured Streaming jobs: the batch reports kept current as rows arrive."""
