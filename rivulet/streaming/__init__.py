"""Structured Streaming jobs: ingesting record versions as they are loaded."""
