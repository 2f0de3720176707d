"""Structured Streaming jobs on monthly credit records."""
