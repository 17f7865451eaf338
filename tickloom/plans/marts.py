"""Per-minute rollup and the gap-filled VWAP marts derived from it."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, expr, inline, lit, struct, when

from tickloom.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    ceil_time,
    floor_time,
)
from tickloom.functions.trades import HAS_POSITIVE_PRICE_AND_SIZE, vwap
from tickloom.operators.rollup import sum_increments, downsample, roll_up
from tickloom.operators.spine import time_bounds, fill_gaps, resolve_now, build_spine
from tickloom.schemas import DOUBLE, LONG, TEXT, TIME, schema_of
from tickloom.storage.table import Table

MART_SCHEMA = schema_of(
    minute=TIME,
    total_volume=DOUBLE,
    total_volume_price=DOUBLE,
    vwap=DOUBLE,
    num_trades=LONG,
)

GRAINS = {"5_minutes": FIVE_MINUTES, "hour": HOUR, "day": DAY}


def mart_table(spark: SparkSession, path: str, keys: Sequence[str] = ()) -> Table:
    """Return the 5-minute mart table, sorted by interval. It is too small to partition by day."""
    schema = schema_of(schema_of(**dict.fromkeys(keys, TEXT)), MART_SCHEMA)
    return Table(spark, path, schema, order_by=["minute", *keys])


def minute_sums(staged_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate volume, turnover and trade count for each minute that has staged trades."""
    return roll_up(staged_df, MINUTE, keys, time="trade_time")


def with_vwap(rollup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select a rollup's ``keys`` and measures, and add the derived VWAP column."""
    return rollup_df.select(
        *keys, "total_volume", "total_volume_price", vwap().alias("vwap"), "num_trades"
    )


def minute_series(
    bounds_df: DataFrame, width: timedelta = MINUTE, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a spine of ``width`` intervals covering the minutes from ``earliest`` to ``latest``.

    The latest minute is excluded because it is still incomplete.
    """
    start = when(expr("earliest < latest"), floor_time("earliest", width))
    return build_spine(bounds_df, start, col("latest"), width, "minute", keep_cols)


def vwap_mart(per_minute_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build the 5-minute VWAP series across all products, filling empty intervals with zeros.

    The series ends at the minute of ``as_of``, which defaults to the rollup's latest minute.
    """
    spine_df = minute_series(time_bounds(per_minute_df, "minute", as_of), FIVE_MINUTES)
    return with_vwap(
        fill_gaps(spine_df, downsample(per_minute_df, FIVE_MINUTES)), ["minute"]
    )


def product_vwap_mart(
    per_minute_df: DataFrame, products_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Build a gap-filled 5-minute VWAP series for each listed product from a per-product rollup."""
    keys = ["product_id"]
    bounds = time_bounds(per_minute_df, "minute", as_of).select(struct("*")).scalar()
    ranges_df = products_df.select(*keys, bounds.alias("bounds")).select(
        *keys, "bounds.*"
    )
    spine_df = minute_series(ranges_df, FIVE_MINUTES, keys)
    filled_df = fill_gaps(spine_df, downsample(per_minute_df, FIVE_MINUTES, keys))
    return with_vwap(filled_df, [*keys, "minute"])


def is_in_chart_range(time_col: str, now: Column, lookback: timedelta) -> Column:
    """Check whether ``time_col`` is in a complete 5-minute interval fully within ``lookback``.

    Rounding the bounds instead of the column allows predicate pushdown.
    """
    start = ceil_time(now - lookback, FIVE_MINUTES)
    stop = floor_time(now, FIVE_MINUTES)
    return (col(time_col) >= start) & (col(time_col) < stop)


def vwap_chart(
    keys_df: DataFrame, sums_df: DataFrame, now: Column, lookback: timedelta
) -> DataFrame:
    """Compute VWAP per row of ``keys_df`` and 5-minute ``vwap_period`` within ``lookback``.

    ``keys_df`` must contain only the key columns of ``sums_df``. Empty intervals have a VWAP of 0.
    """
    start = floor_time(now - lookback, FIVE_MINUTES)
    stop = floor_time(now, FIVE_MINUTES)
    spine_df = build_spine(
        keys_df, start, stop, FIVE_MINUTES, "vwap_period", keys_df.columns
    )
    return fill_gaps(spine_df, sums_df).select(*spine_df.columns, vwap().alias("vwap"))


def trailing_vwap(
    raw_df: DataFrame, as_of: datetime | None = None, lookback: timedelta = DAY
) -> DataFrame:
    """Compute 5-minute VWAP across all products for ``lookback`` before ``as_of``, newest first.

    The oldest interval is usually only partly inside the window, in which case its VWAP is 0.
    """
    now = resolve_now(raw_df, as_of)
    trades_df = raw_df.filter(HAS_POSITIVE_PRICE_AND_SIZE).filter(
        is_in_chart_range("time", now, lookback)
    )
    sums_df = roll_up(trades_df, FIVE_MINUTES, name="vwap_period")
    single_row_df = raw_df.sparkSession.range(0, 1, numPartitions=1).select()
    return vwap_chart(single_row_df, sums_df, now, lookback).orderBy(
        desc("vwap_period")
    )


def roll_up_to_grains(increments_df: DataFrame) -> DataFrame:
    """Aggregate a minute rollup into per-product totals and VWAP at each of the :data:`GRAINS`."""
    base_df = downsample(
        increments_df.filter("product_id IS NOT NULL"), FIVE_MINUTES, ["product_id"]
    )
    periods = [
        struct(
            lit(grain).alias("grain"), floor_time("minute", width).alias("period_start")
        )
        for grain, width in GRAINS.items()
    ]
    keys = ["grain", "product_id", "period_start"]
    return with_vwap(
        sum_increments(base_df.select("*", inline(array(*periods))), keys), keys
    )
