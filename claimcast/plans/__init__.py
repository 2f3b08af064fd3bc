"""The forecast pipeline built from the operators, and the job that persists its stages."""
