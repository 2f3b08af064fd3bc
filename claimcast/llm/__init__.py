"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

This package uses the library's shared helpers. Nothing else in the library depends on it.
"""
