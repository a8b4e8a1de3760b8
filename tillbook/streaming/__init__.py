"""Structured Streaming versions of the sales jobs and feed merges."""
