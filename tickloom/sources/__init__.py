"""Batch and streaming readers for captured tables and raw feed messages."""
