"""Structured Streaming jobs over landing raw pulls."""
