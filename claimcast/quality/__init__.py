"""Data quality checks to run on the inputs before relying on a forecast."""
