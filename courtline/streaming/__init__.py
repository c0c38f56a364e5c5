"""Structured Streaming jobs of the live feed."""
