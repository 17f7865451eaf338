"""Parquet tables with safe appends and rewrites, and scratch storage utilities."""
