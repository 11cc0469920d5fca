"""Structured Streaming jobs: request scoring and daily prices."""
