"""Ingestion rate and VWAP charts for the operations dashboard, computed up to wall-clock time."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickloom.functions.clock import (
    DAY,
    FIVE_MINUTES,
    MINUTE,
    bucket,
    to_naive_utc,
    time_literal,
)
from tickloom.functions.trades import HAS_POSITIVE_PRICE_AND_SIZE, trade_count
from tickloom.monitoring.rate import rate_from_increments
from tickloom.operators.rollup import downsample, signed_increments
from tickloom.plans.marts import is_in_chart_range, vwap_chart
from tickloom.storage.merging import rollup_table
from tickloom.storage.table import Load
from tickloom.streaming.runner import AdditiveView


class ChartsView(AdditiveView):
    """Ingestion rate and trailing VWAP across all products, zero-filled after the feed stops."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.sums = rollup_table(spark, f"{root}/sums")

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("time", "price", "last_size")

    def count(self, batch_df: DataFrame, batch_id: Load, sign: int) -> None:
        minute_sums_df = batch_df.groupBy(bucket("time", MINUTE).alias("minute")).agg(
            expr(
                f"sum(if({HAS_POSITIVE_PRICE_AND_SIZE}, last_size, 0)) AS total_volume"
            ),
            expr(
                f"sum(if({HAS_POSITIVE_PRICE_AND_SIZE}, last_size * price, 0)) AS total_volume_price"
            ),
            trade_count().alias("num_trades"),
        )
        self.sums.add(signed_increments(minute_sums_df, sign), batch_id)

    def read(
        self, as_of: datetime | None = None, lookback: timedelta = DAY
    ) -> DataFrame:
        """Return ``chart``, ``period`` and ``value`` rows up to ``as_of`` (default: now).

        The ``rate`` chart covers every completed minute since the first trade, and the ``vwap``
        chart covers the 5-minute intervals within ``lookback``. Only pre-aggregated sums are read.
        """
        as_of = to_naive_utc(as_of or datetime.now(UTC))
        now = time_literal(as_of)
        recent_df = self.sums.increments(
            self.sums.days(since=(as_of - lookback).date())
        )
        sums_df = downsample(
            recent_df.filter(is_in_chart_range("minute", now, lookback)), FIVE_MINUTES
        )
        sums_df = sums_df.filter("num_trades > 0").withColumnRenamed(
            "minute", "vwap_period"
        )
        single_series_df = self.spark.range(0, 1, numPartitions=1).select()
        vwap_df = vwap_chart(single_series_df, sums_df, now, lookback).select(
            lit("vwap"), "*"
        )
        rate_df = rate_from_increments(self.sums.increments(), as_of).select(
            lit("rate"), "*"
        )
        charts_df = rate_df.union(vwap_df).toDF("chart", "period", "value")
        return charts_df.select(now.alias("refreshed_at"), "*")
