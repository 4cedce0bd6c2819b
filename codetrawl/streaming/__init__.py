"""Structured Streaming versions of the audit's maintenance jobs."""
