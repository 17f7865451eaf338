"""Data models: staging, the per-minute rollup and the VWAP marts."""
