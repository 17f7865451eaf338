"""Market tick ingestion, rollups, monitoring and analytics on PySpark."""

__version__ = "0.1.0"
