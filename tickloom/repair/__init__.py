"""Repair jobs for stored tables: deduplication, backfills and rollup maintenance."""
