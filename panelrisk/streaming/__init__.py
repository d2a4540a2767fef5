"""Structured Streaming jobs over delivered statement and submission files."""
