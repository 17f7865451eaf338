"""Data quality tests and audits for stored trades."""
