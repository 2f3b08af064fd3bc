"""Stored tables that Structured Streaming updates incrementally as input files arrive.

These streams use no watermark, so late-arriving claims and corrections are never dropped.
"""
