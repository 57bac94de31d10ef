"""Structured Streaming versions of the feed load and the reports."""
