"""Structured Streaming jobs: staged files processed as they arrive."""
