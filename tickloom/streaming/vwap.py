"""Incremental per-product VWAP views: sliding window, dashboard and finalized intervals."""

from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import StructType

from tickloom.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    bucket,
    to_naive_utc,
    time_literal,
)
from tickloom.functions.trades import IS_TRADE, trade_sums, vwap
from tickloom.operators.rollup import product_sums, signed_increments
from tickloom.plans.marts import is_in_chart_range, vwap_chart
from tickloom.schemas import DOUBLE, LONG, TEXT, TICKER_SCHEMA, TIME, schema_of
from tickloom.storage.manifest import ConflictError
from tickloom.storage.merging import rollup_table
from tickloom.storage.table import Load, Table
from tickloom.streaming.runner import LiveView, AdditiveView

_TRADE_COLUMNS = ("product_id", "time", "price", "last_size")

# Columns stored for a late trade: enough to identify it and to restate its interval.
_LATE_TRADE_SCHEMA = StructType(
    [
        TICKER_SCHEMA[name]
        for name in (*_TRADE_COLUMNS, "sequence", "trade_id", "received_at")
    ]
)

_FINAL_VWAP_SCHEMA = schema_of(
    product_id=TEXT, period=TIME, num_trades=LONG, total_volume=DOUBLE, vwap=DOUBLE
)


class SlidingVwapView(AdditiveView):
    """Sliding-window VWAP that always includes late trades.

    Defaults to a one-hour window that slides every five minutes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: timedelta = HOUR,
        step: timedelta = FIVE_MINUTES,
    ):
        if length < step or length % step:
            raise ValueError("the window length must be a multiple of the step")
        super().__init__(spark, root)
        self.length, self.step = length, step
        self.windows = rollup_table(
            spark, f"{root}/windows", "window_start", ["product_id"]
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.filter(IS_TRADE).select(*_TRADE_COLUMNS)

    def count(self, batch: DataFrame, batch_id: Load, sign: int) -> None:
        # Pre-aggregate per step so that sums, not individual trades, are exploded into each window.
        first_start = col("period") - (self.length - self.step)
        window_starts = explode(sequence(first_start, "period", lit(self.step)))
        partial_sums = product_sums(batch, self.step).withColumn(
            "window_start", window_starts
        )
        self.windows.add(
            signed_increments(self.windows.merge(partial_sums), sign), batch_id
        )

    def read(self) -> DataFrame:
        nonempty_windows = self.windows.read().filter("num_trades > 0")
        return nonempty_windows.select(
            "product_id",
            "window_start",
            (col("window_start") + self.length).alias("window_end"),
            "num_trades",
            "total_volume",
            vwap().alias("vwap"),
        )


class VwapDashboardView(AdditiveView):
    """Each product's 5-minute VWAP chart, refreshed from stored sums instead of raw trades."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.sums = rollup_table(
            spark, f"{root}/sums", "vwap_period", ["product_id"], latest=["last_time"]
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.filter(IS_TRADE).select(*_TRADE_COLUMNS)

    def count(self, batch: DataFrame, batch_id: Load, sign: int) -> None:
        intervals = batch.groupBy(
            bucket("time", FIVE_MINUTES).alias("vwap_period"), "product_id"
        )
        sums = intervals.agg(*trade_sums(), F.max("time").alias("last_time"))
        self.sums.add(signed_increments(sums, sign), batch_id)

    def read(self, as_of: datetime | None = None, span: timedelta = DAY) -> DataFrame:
        """Return the chart over the ``span`` before ``as_of`` for products traded in that range.

        ``as_of`` defaults to the latest trade time.
        """
        if as_of is None:
            latest_day = sorted(self.sums.days())[-1:]
            as_of = self.sums.increments(latest_day).agg(F.max("last_time")).first()[0]
        now = time_literal(as_of)
        days = self.sums.days(since=to_naive_utc(as_of - span).date()) if as_of else ()
        nonempty_intervals = self.sums.read(days).filter("num_trades > 0")
        sums = nonempty_intervals.filter(is_in_chart_range("vwap_period", now, span))
        products = sums.select("product_id").distinct()
        return vwap_chart(products, sums.drop("last_time"), now, span)


class ClosedVwapView(LiveView):
    """5-minute VWAPs that are published once, after a grace period, and never updated.

    A trade's lateness depends on its own arrival time, not on batch boundaries. Late trades go to
    the ``late`` table. An interval closes once both the latest on-time event time and the latest
    arrival time reach its deadline, so a single future-dated trade cannot make others late.
    Closed intervals are published whenever the view has caught up. A backlog may therefore be
    processed in any order, but subsequent data must have later arrival times.
    """

    # Each published batch is numbered by the index of the last interval it closes.
    _PUBLICATION = "closed intervals"
    # Batch markers that record the last interval whose deadline has been reached in arrival time.
    _ARRIVAL = "arrival clock"
    _END = Load("end of stream")

    def __init__(self, spark: SparkSession, root: str, grace: timedelta = 10 * MINUTE):
        super().__init__(spark, root)
        self.wait = FIVE_MINUTES + grace
        self.sums = rollup_table(
            spark, f"{root}/sums", "period", ["product_id"], latest=["time"]
        )
        self.late = Table(spark, f"{root}/late", _LATE_TRADE_SCHEMA, "time")
        self.published = Table(spark, f"{root}/published", _FINAL_VWAP_SCHEMA, "period")

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select(*_LATE_TRADE_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: Load) -> None:
        max_received_at = batch.agg(F.max("received_at")).first()[0]
        if max_received_at and self.published.has(self._END):
            raise ConflictError(f"the stream of {self.root} was declared to have ended")
        trades = self._judged(batch)
        self.late.add(trades.filter("NOT on_time"), batch_id)
        self.sums.add(self._on_time_sums(trades), batch_id)
        if self._due_by(max_received_at) > (self.sums.latest_load(self._ARRIVAL) or 0):
            self.sums.mark(Load(self._ARRIVAL, self._due_by(max_received_at)))

    def retract(self, batch: DataFrame, batch_id: Load) -> None:
        self.sums.add(
            signed_increments(self._on_time_sums(self._judged(batch)), -1), batch_id
        )

    def settle(self) -> None:
        last_closed, last_due = self._last_closed(), self._due_by(self._latest_trade())
        if not self.published.has(self._END):
            last_due = min(last_due, self.sums.latest_load(self._ARRIVAL) or 0)
        if last_due > last_closed:
            first, last = (
                time_literal(_interval_start(n)) for n in (last_closed + 1, last_due)
            )
            days = self.sums.days(since=_interval_start(last_closed).date())
            due_sums = self.sums.read(days).filter(col("period").between(first, last))
            finalized = due_sums.filter("num_trades > 0").withColumn("vwap", vwap())
            self.published.add(finalized, Load(self._PUBLICATION, last_due))

    def finish(self) -> Self:
        """Mark the stream as ended: stop waiting on arrival time and reject further input."""
        self.published.mark(self._END)
        self.settle()
        return self

    def read(self) -> DataFrame:
        return self.published.read()

    def _last_closed(self) -> int:
        return self.published.latest_load(self._PUBLICATION) or 0

    def _due_by(self, timestamp: datetime | None) -> int:
        return (
            (timestamp - datetime.min - self.wait) // FIVE_MINUTES if timestamp else 0
        )

    def _latest_trade(self) -> datetime | None:
        return (
            self.sums.increments(sorted(self.sums.days())[-1:])
            .agg(F.max("time"))
            .first()[0]
        )

    def _judged(self, batch: DataFrame) -> DataFrame:
        trades = batch.filter(IS_TRADE).withColumn(
            "period", bucket("time", FIVE_MINUTES)
        )
        period = col("period")
        # Input may be out of order, so any trade for an already published interval counts as late.
        is_open = period > time_literal(_interval_start(self._last_closed()))
        is_on_time = is_open & (col("received_at") < period + self.wait)
        return trades.withColumn("on_time", is_on_time)

    @staticmethod
    def _on_time_sums(trades: DataFrame) -> DataFrame:
        intervals = trades.filter("on_time").groupBy("period", "product_id")
        return intervals.agg(*trade_sums(), F.max("time").alias("time"))


def _interval_start(index: int) -> datetime:
    return datetime.min + index * FIVE_MINUTES
