"""Readers for a capture: a directory with one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.operators.layout import repartition_if_small
from tickloom.sources.files import stream_files

SCHEMAS = {
    "ticker": schemas.TICKER_SCHEMA,
    "ticker_backfill": schemas.TICKER_SCHEMA,
    "feed_messages": schemas.FEED_MESSAGES_SCHEMA,
    "minute_increments": schemas.MINUTE_INCREMENTS_SCHEMA,
    "products": schemas.PRODUCTS_SCHEMA,
    "listeners": schemas.LISTENERS_SCHEMA,
}


def table_path(capture_dir: str, table: str) -> str:
    """Return the path of ``table`` within a capture."""
    return f"{str(capture_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, capture_dir: str, table: str) -> DataFrame:
    """Read a captured table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(capture_dir, table))


def read_messages(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Read the captured feed messages, repartitioning if needed to parallelize decoding."""
    return repartition_if_small(read_table(spark, capture_dir, "feed_messages"))


def stream_table(
    spark: SparkSession, capture_dir: str, table: str, **limits: int
) -> DataFrame:
    """Read a captured table as a stream. ``limits`` are passed to :func:`stream_files`."""
    return stream_files(spark, table_path(capture_dir, table), SCHEMAS[table], **limits)
