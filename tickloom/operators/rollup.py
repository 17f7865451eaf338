"""Additive sums per time bucket. Partial aggregation avoids skew from a busy product or minute."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tickloom.functions.clock import bucket, floor_time
from tickloom.functions.trades import IS_TRADE, trade_sums
from tickloom.schemas import SUMS_SCHEMA


def roll_up(
    df: DataFrame,
    width: timedelta,
    keys: Sequence[Column | str] = (),
    time: str = "time",
    name: str = "minute",
) -> DataFrame:
    """Aggregate volume, turnover and trade count per bucket and ``keys``, ignoring null times."""
    return df.groupBy(bucket(time, width).alias(name), *keys).agg(*trade_sums())


def product_sums(
    ticker_df: DataFrame, width: timedelta, name: str = "period"
) -> DataFrame:
    """Aggregate trades with a positive price and size per product and bucket."""
    return roll_up(ticker_df.filter(IS_TRADE), width, ["product_id"], name=name)


def sum_increments(
    increments_df: DataFrame,
    keys: Sequence[Column | str],
    measures: Sequence[str] = tuple(SUMS_SCHEMA.names),
) -> DataFrame:
    """Sum the increments into one row per key."""
    return increments_df.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in measures)
    )


def signed_increments(
    sums_df: DataFrame, sign: int, measures: Sequence[str] = tuple(SUMS_SCHEMA.names)
) -> DataFrame:
    """Return increments that add ``sums_df`` to a rollup, or retract it if ``sign`` is -1."""
    return (
        sums_df
        if sign > 0
        else sums_df.withColumns({name: -col(name) for name in measures})
    )


def downsample(
    sums_df: DataFrame, width: timedelta, keys: Sequence[str] = (), time: str = "minute"
) -> DataFrame:
    """Re-aggregate a rollup into wider buckets without rescanning the trades."""
    return sum_increments(sums_df, [floor_time(time, width).alias(time), *keys])
