"""Structured Streaming jobs over the listing topic and the bronze table."""
