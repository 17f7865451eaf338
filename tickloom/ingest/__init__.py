"""Ingestion of raw feed messages into the typed raw trade table."""
