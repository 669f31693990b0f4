"""Structured Streaming versions of the activity, engagement and interaction metrics."""
