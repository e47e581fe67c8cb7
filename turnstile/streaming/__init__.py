"""Structured Streaming jobs over newly landed table files."""
