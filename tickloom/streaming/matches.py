"""Join messages from the matches channel to their ticks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, min_by, struct, when

from tickloom.functions import wire
from tickloom.functions.clock import MINUTE, bucket, micros_between
from tickloom.ingest.decode import filter_product_messages
from tickloom.operators.joins import join_summary
from tickloom.operators.layout import repartition_if_small
from tickloom.schemas import LONG, TEXT, TIME, schema_of
from tickloom.storage.merging import MergingTable
from tickloom.storage.table import Load, Table
from tickloom.streaming.lookback import read_nearby_rows
from tickloom.streaming.runner import LiveView

_TRADE_KEYS = ("trade_id", "listener_id", "product_id")

_MESSAGE_SCHEMA = schema_of(
    message_id=LONG, product_id=TEXT, trade_id=LONG, received_at=TIME
)
_TRADE_MESSAGE_SCHEMA = schema_of(_MESSAGE_SCHEMA, listener_id=LONG, message_type=TEXT)
_PAIR_SCHEMA = schema_of(_MESSAGE_SCHEMA, tick_message_id=LONG, lag_us=LONG)


def select_trade_messages(messages: DataFrame) -> DataFrame:
    """Return the match and ticker messages that have a product ID and a trade ID."""
    return (
        filter_product_messages(messages, ["match", "ticker"], trade_id="string")
        .withColumn("trade_id", expr(wire.as_id("body.trade_id")))
        .filter("trade_id IS NOT NULL")
        .select(*_TRADE_MESSAGE_SCHEMA.names)
    )


def _select_first_tick_per_match(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_MESSAGE_SCHEMA.names).agg(
        F.min("tick_message_id").alias("tick_message_id"),
        min_by("lag_us", "tick_message_id").alias("lag_us"),
    )


def pair_matches(trade_messages: DataFrame, tolerance: timedelta) -> DataFrame:
    """Join each match to the first tick of its trade and listener received within ``tolerance``.

    A range join would produce every match-tick combination for a heavily duplicated trade. Instead,
    time is split into buckets as wide as a match's tolerance window, so each window covers the end
    of one bucket and the start of the next. Copying each tick into the previous bucket reduces the
    lookup to two running minima.
    """
    arrival_keys = [*_TRADE_KEYS, "received_at"]
    arrivals = trade_messages.groupBy(*arrival_keys).agg(
        expr("min(message_id) FILTER (WHERE message_type = 'ticker') AS tick_id"),
        expr("bool_or(message_type = 'match') AS has_match"),
    )
    received = col("received_at")
    times = {
        "tick": received,
        "echo": received - 2 * tolerance,
        "opening": received - tolerance,
    }
    timeline = (
        arrivals.withColumns(times)
        .unpivot(arrivals.columns, list(times), "role", "at")
        .filter("if(role = 'opening', has_match, tick_id IS NOT NULL)")
        .withColumn("lap", bucket("at", 2 * tolerance))
    )
    bucket_window = Window.partitionBy(*_TRADE_KEYS, "lap")
    tick = struct(col("tick_id"), received.alias("tick_at"))
    first_tick = least(
        F.min(when(col("role") == "tick", tick)).over(
            bucket_window.orderBy(desc("at"))
        ),
        F.min(when(col("role") == "echo", tick)).over(bucket_window.orderBy("at")),
    )
    first_ticks = timeline.withColumn("found", first_tick).filter("role = 'opening'")
    matches = trade_messages.filter("message_type = 'match'")
    return join_summary(
        matches, first_ticks.select(*arrival_keys, "found.*"), arrival_keys
    ).select(
        *_MESSAGE_SCHEMA.names,
        col("tick_id").alias("tick_message_id"),
        micros_between("received_at", "tick_at").alias("lag_us"),
    )


class MatchPairsView(LiveView):
    """Match messages joined to their ticks, with null tick columns until a tick arrives.

    A watermarked outer join would delay the latest unpaired matches and drop late ticks. This view
    stores each match immediately and updates its row when a tick arrives in any later batch.
    """

    follows_feed = True

    def __init__(self, spark: SparkSession, root: str, tolerance: timedelta = MINUTE):
        super().__init__(spark, root)
        self.tolerance = tolerance
        self.sightings = Table(
            spark,
            f"{root}/sightings",
            _TRADE_MESSAGE_SCHEMA,
            "received_at",
            order_by=["received_at"],
        )
        self.pairs = MergingTable(
            spark,
            f"{root}/pairs",
            _PAIR_SCHEMA,
            _select_first_tick_per_match,
            "received_at",
        )

    def apply(self, batch: DataFrame, batch_id: Load) -> None:
        new_rows = self.sightings.add(
            select_trade_messages(repartition_if_small(batch)), batch_id
        )
        nearby_rows = read_nearby_rows(
            self.sightings, new_rows, _TRADE_KEYS, self.tolerance
        )
        self.pairs.add(pair_matches(nearby_rows, self.tolerance), batch_id)

    def read(self) -> DataFrame:
        return self.pairs.read().drop("received_at")
