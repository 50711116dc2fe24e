"""Structured Streaming jobs over arriving snapshot and feed files."""
