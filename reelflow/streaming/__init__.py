"""Structured Streaming jobs over landed tables that grow by new files."""
