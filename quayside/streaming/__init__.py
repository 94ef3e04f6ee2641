"""Structured Streaming versions of the batch loads, and monitors for the issue feed."""
