"""Structured Streaming jobs over the post, point and topic streams."""
