"""Structured Streaming forms of the report jobs."""
