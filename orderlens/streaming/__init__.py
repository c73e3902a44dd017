"""Structured Streaming jobs over raw order files as they land."""
