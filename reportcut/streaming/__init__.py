"""Structured Streaming jobs over landed report rows."""
