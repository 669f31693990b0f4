"""Metric table declarations, sinks and the refresh / backfill jobs."""
