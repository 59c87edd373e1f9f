"""Structured Streaming jobs: keep catalogue tables current from rows that arrive over time."""
