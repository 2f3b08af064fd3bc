"""Utilities for reading inputs with explicit schemas and writing results safely."""
