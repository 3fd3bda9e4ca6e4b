"""Structured Streaming jobs over monthly dump files and published rows."""
