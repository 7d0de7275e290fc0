"""Schemas, readers and writers for the raw log and the event tables."""
