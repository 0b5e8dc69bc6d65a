"""Structured Streaming jobs: live counts, continuous intake and the monitor."""
