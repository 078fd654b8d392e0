"""Structured Streaming jobs over the file listing and the request feed."""
