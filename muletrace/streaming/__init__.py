"""Structured Streaming jobs that process the incoming transaction feed."""
