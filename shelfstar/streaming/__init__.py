"""Structured Streaming jobs over sales extracts arriving as files."""
