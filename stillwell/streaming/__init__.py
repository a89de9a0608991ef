"""Structured Streaming jobs. Each `start_*` function takes input streams and paths and returns the started query."""
