"""Structured Streaming jobs over arriving reports and landing export files."""
