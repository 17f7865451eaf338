"""Listener health metrics: traffic and downtime."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tickloom.functions.clock import HOUR, bucket, micros_between
from tickloom.ingest.decode import IS_REJECTED, IS_TICK, decode_ticks
from tickloom.operators.running import Axis, RunningAggregate, running_totals
from tickloom.storage.scratch import materialize

ERROR_TYPE = "error"


def hourly_metrics(messages: DataFrame) -> DataFrame:
    """Compute message counts by outcome, bytes and max tick delay per listener and arrival hour.

    ``num_errors`` counts errors reported by the exchange, and ``num_rejected`` counts messages
    quarantined during ingestion.
    """
    tick_delay = when(expr(IS_TICK), micros_between("time", "received_at"))
    return (
        decode_ticks(messages)
        .groupBy("listener_id", bucket("received_at", HOUR).alias("hour"))
        .agg(
            expr("count(*) AS num_messages"),
            expr(f"count_if({IS_TICK}) AS num_ticks"),
            expr(f"count_if({IS_REJECTED}) AS num_rejected"),
            expr(f"count_if(message_type = '{ERROR_TYPE}') AS num_errors"),
            expr("coalesce(sum(octet_length(payload)), 0) AS payload_bytes"),
            F.max(tick_delay).alias("max_delay_us"),
        )
    )


def downtime(messages: DataFrame) -> DataFrame:
    """Find the intervals between connections during which a listener had no open connection.

    A connection is considered open from its first message to its last. Connections may overlap,
    for example when a new one starts before the old one stops. Payloads are not read.
    """
    connections = materialize(
        messages.groupBy("listener_id", "connection_id").agg(
            F.min("received_at").alias("opened"), F.max("received_at").alias("closed")
        )
    )
    running_aggs = {"down_from": RunningAggregate("max", "closed", "before")}
    open_time_axis = Axis("opened", bucket("opened", HOUR))
    return (
        running_totals(connections, ["listener_id"], open_time_axis, running_aggs)
        .filter("down_from < opened")
        .select(
            "listener_id",
            "down_from",
            col("opened").alias("down_until"),
            micros_between("down_from", "opened").alias("down_us"),
        )
    )
