"""Restartable Structured Streaming jobs that commit each micro-batch once."""
