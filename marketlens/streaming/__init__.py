"""Structured Streaming jobs: live counters, windows, stream joins and keyed state."""
