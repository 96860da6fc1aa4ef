"""Structured Streaming jobs: topic to bronze, bronze to silver, running counts."""
