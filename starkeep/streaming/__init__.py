"""Structured Streaming jobs that process trip feed files as they arrive."""
