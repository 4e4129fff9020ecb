"""Structured Streaming jobs over the truck topic and incoming sales files."""
