"""Structured Streaming jobs over landing files of the raw event log."""
