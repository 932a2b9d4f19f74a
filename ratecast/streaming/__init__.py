"""Structured Streaming versions of the feature, scoring and count jobs."""
