"""Structured Streaming jobs over the comment and reaction feeds."""
