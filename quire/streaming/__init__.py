"""Structured Streaming jobs over the Bronze review feed."""
