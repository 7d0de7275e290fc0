"""Relational building blocks over the event tables and the raw log."""
