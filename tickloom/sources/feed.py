"""Registry of raw feed message sources for listeners, keyed by type name.

Every source returns a stream matching :data:`tickloom.schemas.FEED_MESSAGES_SCHEMA`. The exchange's
WebSocket is not a supported source because it cannot be replayed after a failure or read by more
than one task. Use a relay to write its messages to files or Kafka.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions import wire
from tickloom.schemas import FEED_MESSAGES_SCHEMA
from tickloom.settings import Settings, SettingsError, validate_settings, resolve_type
from tickloom.sources.files import stream_files

Reader = Callable[[SparkSession, Settings], DataFrame]


@dataclass(frozen=True)
class _Source:
    read: Reader
    required: Mapping[str, type]
    optional: Mapping[str, type]


_SOURCES: dict[str, _Source] = {}


def register_source(
    name: str, required: Mapping[str, type], optional: Mapping[str, type] | None = None
) -> Callable[[Reader], Reader]:
    """Return a decorator that registers a reader and its supported settings under ``name``."""

    def register(reader: Reader) -> Reader:
        _SOURCES[name] = _Source(reader, required, optional or {})
        return reader

    return register


def source_reader(settings: Settings) -> Reader:
    """Validate ``settings`` and return the configured reader without reading any data."""
    source = resolve_type("source", settings, _SOURCES)
    optional = {"subscription": Mapping, **source.optional}
    validate_settings("source", settings, {"type": str, **source.required}, optional)
    if settings.get("batch_files", 1) < 1:
        raise SettingsError("source: 'batch_files' must be at least 1")
    return source.read


@register_source("parquet", required={"path": str}, optional={"batch_files": int})
@register_source("json", required={"path": str}, optional={"batch_files": int})
def _read_files(spark: SparkSession, settings: Settings) -> DataFrame:
    return stream_files(
        spark,
        settings["path"],
        FEED_MESSAGES_SCHEMA,
        settings["type"],
        settings.get("batch_files"),
    )


@register_source("kafka", required={"options": Mapping}, optional={"listener_id": int})
def _read_kafka(spark: SparkSession, settings: Settings) -> DataFrame:
    kafka_df = spark.readStream.format("kafka").options(**settings["options"]).load()
    return kafka_messages(kafka_df, settings.get("listener_id", 0))


def kafka_messages(kafka_df: DataFrame, listener_id: int) -> DataFrame:
    """Convert one Kafka topic's records to feed messages, using the partition as connection id."""
    return kafka_df.selectExpr(
        "shiftleft(bigint(partition), 48) + offset AS message_id",
        f"bigint({listener_id}) AS listener_id",
        "bigint(partition) AS connection_id",
        f"{wire.to_utc_ntz('timestamp')} AS received_at",
        "string(value) AS payload",
    )
