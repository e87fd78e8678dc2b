"""Structured Streaming jobs over export lines arriving in files."""
