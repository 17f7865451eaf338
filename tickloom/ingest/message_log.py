"""Example custom sink that stores every message unmodified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tickloom.ingest.sinks import Sink, register_sink
from tickloom.schemas import FEED_MESSAGES_SCHEMA
from tickloom.storage.table import Load, Table


def get_message_log_table(spark: SparkSession, path: str) -> Table:
    """Return the table that :class:`MessageLogSink` writes to."""
    return Table(spark, path, FEED_MESSAGES_SCHEMA, "received_at")


@register_sink("message_log")
class MessageLogSink(Sink):
    """Sink that stores raw messages. Forwarding the batch id makes writes idempotent."""

    required = {"path": str}

    def open(self, spark: SparkSession) -> None:
        self.log = get_message_log_table(spark, self.settings["path"])

    def write(self, messages: DataFrame, batch_id: Load) -> None:
        self.log.add(messages, batch_id)


def summarize_listener_traffic(messages: DataFrame) -> DataFrame:
    """Return message and connection counts, payload bytes and the message id range per listener."""
    return messages.groupBy("listener_id").agg(
        count("*").alias("num_messages"),
        count_distinct("connection_id").alias("num_connections"),
        expr("coalesce(sum(octet_length(payload)), 0)").alias("payload_bytes"),
        F.min("message_id").alias("first_message_id"),
        F.max("message_id").alias("last_message_id"),
    )
