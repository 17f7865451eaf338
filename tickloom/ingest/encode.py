"""Serialize stored ticks as feed messages, for consumers that only read the exchange's format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from tickloom.ingest.decode import TICKER_TYPE, WIRE_FIELD_ORDER
from tickloom.schemas import DOUBLE, TICK_SCHEMA

_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}


def _encode_field(name: str) -> Column:
    return (
        col(name).cast("string").alias(name)
        if TICK_SCHEMA[name].dataType == DOUBLE
        else col(name)
    )


def encode_ticks(ticker: DataFrame) -> DataFrame:
    """Serialize each tick to a JSON ``payload``.

    Ids are unquoted, other numbers are quoted, and null fields are omitted. All sixteen values
    round-trip through decoding, unless an id is negative.
    """
    message = struct(
        lit(TICKER_TYPE).alias("type"), *map(_encode_field, WIRE_FIELD_ORDER)
    )
    return ticker.select(to_json(message, _TIME_FORMAT).alias("payload"))


def export_ticks(ticker: DataFrame, output_dir: str) -> DataFrame:
    """Write the ticks as JSON lines to ``output_dir``, which must not exist, and read them back."""
    encode_ticks(ticker).write.text(output_dir)
    return ticker.sparkSession.read.text(output_dir).toDF("payload")
