"""Structured Streaming jobs over bronze arrivals and landing files."""
