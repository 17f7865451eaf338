"""Ingestion jobs that read the capture in ``sf_dir`` and write under the scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.ingest import census, encode, strict, subscriptions
from tickloom.ingest.decode import IS_REJECTED, decode_ticks
from tickloom.ingest.listener import run_listener
from tickloom.ingest.message_log import (
    summarize_listener_traffic,
    get_message_log_table,
)
from tickloom.ingest.sinks import read_json_lines
from tickloom.operators.layout import estimate_scan_tasks
from tickloom.schemas import TICK_SCHEMA
from tickloom.sources.capture import read_messages, read_table, table_path
from tickloom.storage.scratch import scratch_folder
from tickloom.storage.table import Load


def _listen(spark: SparkSession, sf_dir: str, **sink: str) -> None:
    source = {"type": "parquet", "path": table_path(sf_dir, "feed_messages")}
    run_listener(
        spark,
        {
            "source": source,
            "sink": sink,
            "checkpoint": scratch_folder(spark, "listener"),
        },
    )


def listen_to_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed to JSON Lines files and return the written lines.

    All valid messages except acknowledgements are stored, including unknown fields, so data
    outside the current schema is preserved.
    """
    path = scratch_folder(spark, "lines")
    quarantine_path = scratch_folder(spark, "quarantine")
    _listen(spark, sf_dir, type="file", path=path, quarantine=quarantine_path)
    return read_json_lines(spark, path)


def listen_to_custom_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed to a custom sink and summarize the stored messages per listener.

    The listener looks up the sink by its registered name, so teams can add destinations without
    changing the library.
    """
    path = scratch_folder(spark, "message-log")
    _listen(spark, sf_dir, type="message_log", path=path)
    return summarize_listener_traffic(get_message_log_table(spark, path).read())


def tick_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the raw table as ticker messages in the feed's wire format and return the lines."""
    return encode.export_ticks(
        read_table(spark, sf_dir, "ticker"), scratch_folder(spark, "export")
    )


def subscription_rules_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rule violations in each listener's subscription settings.

    Run this before a rollout: the exchange rejects invalid subscriptions or sends no data for them.
    """
    return subscriptions.find_rule_violations(read_table(spark, sf_dir, "listeners"))


def subscription_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data messages that match their listener's subscription.

    Unmatched messages would otherwise be stored twice, by this listener and by the intended one.
    """
    return subscriptions.filter_subscribed_messages(
        read_messages(spark, sf_dir), read_table(spark, sf_dir, "listeners")
    )


def message_field_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields of each message type to detect schema drift in the feed."""
    return census.profile_message_fields(read_messages(spark, sf_dir))
