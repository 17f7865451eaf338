"""Streaming views of product activity: trading bursts and staleness alerts.

Both store activity spans partitioned by end date. Each batch reads only the partitions from its
earliest row onward, and rewrites only those containing a span it could affect.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from tickloom.functions.clock import DAY, MINUTE, bucket, day_of
from tickloom.functions.trades import IS_TRADE, trade_sums, vwap
from tickloom.monitoring.freshness import FIRING, NORMAL, minute_checks
from tickloom.operators.rollup import signed_increments
from tickloom.operators.spans import merge_spans
from tickloom.schemas import SUMS_SCHEMA, TEXT, TIME, schema_of
from tickloom.storage.scratch import materialize
from tickloom.storage.table import Load, Table
from tickloom.streaming.runner import LiveView, AdditiveView

_SPAN_SCHEMA = schema_of(product_id=TEXT, first_time=TIME, last_time=TIME)


def _collect_dates(df: DataFrame) -> set[date]:
    """Collect the distinct non-null dates across all columns of a DataFrame of timestamps."""
    days_df = df.select(explode(array(*map(day_of, df.columns)))).dropna().distinct()
    return {day for (day,) in days_df.collect()}


def _merge_spans(
    table: Table,
    spans_df: DataFrame,
    max_gap: timedelta,
    measures: Sequence[Column],
    batch_id: Load,
) -> set[date]:
    """Merge ``spans_df`` into ``table`` and return the dates of its ends and gap-padded bounds."""
    low = col("first_time") - max_gap
    high = col("last_time") + max_gap
    bounds_df = spans_df.groupBy("product_id", day_of("last_time").alias("day")).agg(
        F.min(low).alias("low"), F.max(high).alias("high")
    )
    if days := _collect_dates(
        spans_df.select(low.alias("low"), "last_time", high.alias("high"))
    ):
        existing_df = table.read(table.days(since=min(days))).join(
            bounds_df, "product_id"
        )
        overlapping_df = existing_df.filter(
            "first_time <= high AND last_time >= low"
        ).select("last_time")
        table.rewrite(
            lambda df: merge_spans(
                spans_df.unionByName(df), ["product_id"], max_gap, measures
            ),
            _collect_dates(overlapping_df.union(spans_df.select("last_time"))),
            batch_id,
        )
    return days


class TradingBurstsView(AdditiveView):
    """Sessionizes each product's trades into bursts, split by default at gaps of over a minute.

    Late trades are always counted and may merge two bursts. A retracted trade is subtracted from
    its burst's totals but does not split the burst.
    """

    def __init__(self, spark: SparkSession, root: str, max_gap: timedelta = MINUTE):
        super().__init__(spark, root)
        self.max_gap = max_gap
        self.bursts = Table(
            spark, f"{root}/bursts", schema_of(_SPAN_SCHEMA, SUMS_SCHEMA), "last_time"
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(IS_TRADE).select(
            "product_id", "time", "price", "last_size"
        )

    def count(self, batch_df: DataFrame, batch_id: Load, sign: int) -> None:
        # Trades in the same bucket of width max_gap always belong to the same burst.
        spans_df = batch_df.groupBy("product_id", bucket("time", self.max_gap)).agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            *trade_sums(),
        )
        sum_exprs = [F.sum(name).alias(name) for name in SUMS_SCHEMA.names]
        spans_df = materialize(
            signed_increments(spans_df.select(*self.bursts.schema.names), sign)
        )
        _merge_spans(self.bursts, spans_df, self.max_gap, sum_exprs, batch_id)

    def read(self) -> DataFrame:
        bursts_df = self.bursts.read().filter("num_trades > 0")
        return bursts_df.select(
            *_SPAN_SCHEMA.names, "num_trades", "total_volume", vwap().alias("vwap")
        )


class ProductAlertsView(LiveView):
    """Logs when each product's one-minute staleness alert fires and recovers.

    ``healthy`` stores runs of consecutive passed checks, and ``products`` stores each product's
    first check and latest message time. A message for any product advances event time, so an idle
    product's alert fires without a message of its own. Late messages correct the log.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.healthy = Table(spark, f"{root}/healthy", _SPAN_SCHEMA, "last_time")
        products_schema = schema_of(product_id=TEXT, first_check=TIME, newest=TIME)
        self.products = Table(spark, f"{root}/products", products_schema)
        log_schema = schema_of(product_id=TEXT, checked_at=TIME, state=TEXT)
        self.log = Table(spark, f"{root}/log", log_schema, "checked_at")

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("product_id", "time", "sequence").dropna()

    def apply(self, batch_df: DataFrame, batch_id: Load) -> None:
        if self.products.has(batch_id):
            return
        checks_df = materialize(minute_checks(batch_df, ["product_id"]))
        passed_df = checks_df.select("product_id", "checked_at", "checked_at").toDF(
            *_SPAN_SCHEMA.names
        )
        days = _merge_spans(self.healthy, passed_df, MINUTE, [], batch_id)

        existing_df = self.products.read()
        combined_df = existing_df.union(
            checks_df.select("product_id", "checked_at", "newest")
        )
        agg_exprs = (
            F.min("first_check").alias("first_check"),
            F.max("newest").alias("newest"),
        )
        products_df = materialize(combined_df.groupBy("product_id").agg(*agg_exprs))
        # Also recompute the days where late data may put an alert before a product's former first
        # run, and where alerts just after the previous maximum event time may now fire.
        backdated_df = existing_df.join(
            products_df, ["product_id", "first_check"], "anti"
        )
        days |= _collect_dates(backdated_df.select("first_check"))
        days |= _collect_dates(
            existing_df.selectExpr(
                "max(newest) clock", "max(newest) + INTERVAL 2 MINUTE due"
            )
        )
        self.log.rewrite(lambda _: self._entries(products_df, days), days, batch_id)
        self.products.rewrite(lambda _: products_df, load=batch_id)

    def _entries(self, products_df: DataFrame, days: set[date]) -> DataFrame:
        runs_df = self.healthy.read(
            self.healthy.days(since=min(days, default=date.max) - DAY)
        )
        transitions = {
            NORMAL: when(col("first_time") > col("first_check"), col("first_time")),
            FIRING: col("last_time") + MINUTE,
        }
        return (
            runs_df.join(products_df, "product_id")
            .withColumns(transitions)
            .unpivot("product_id", list(transitions), "state", "checked_at")
            .filter(col("checked_at") <= products_df.agg(F.max("newest")).scalar())
            .filter(day_of("checked_at").isin([day.isoformat() for day in days]))
        )

    def read(self) -> DataFrame:
        return self.log.read()
