"""Materialized views maintained incrementally with Structured Streaming."""
