"""Idempotent, crash-safe ingestion of source files into stored tables."""
