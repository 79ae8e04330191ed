"""Structured Streaming jobs over the live observation feed."""
