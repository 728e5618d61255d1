"""Structured Streaming front end for incremental refresh."""
