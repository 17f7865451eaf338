"""Monitoring for data freshness, latency and completeness."""
