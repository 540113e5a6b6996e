"""Restartable Structured Streaming jobs built from the library's operators."""
