"""Structured Streaming jobs over uploaded files."""
