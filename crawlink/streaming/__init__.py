"""Structured Streaming jobs over files landing in folders."""
