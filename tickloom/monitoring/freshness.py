"""Staleness alerts and trade arrival latency metrics."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from tickloom.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    bucket,
    ceil_time,
    micros_between,
)
from tickloom.operators.quantiles import exact_quantiles
from tickloom.operators.spine import time_bounds, fill_gaps, resolve_now, build_spine

FIRING = "firing"
NORMAL = "normal"

_DELAY_QUANTILES = {
    "p50_delay_us": Fraction(50, 100),
    "p99_delay_us": Fraction(99, 100),
    "max_delay_us": Fraction(1),
}


def _alert_state(count_col: str, min_messages: int) -> Column:
    return when(col(count_col) < min_messages, FIRING).otherwise(NORMAL).alias("state")


def check_staleness(
    ticker: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = MINUTE,
    min_messages: int = 1,
) -> DataFrame:
    """Evaluate the alert once, firing if the ``lookback`` window has fewer than ``min_messages``.

    The time filter is pushed down to the scan, so this is cheap enough to schedule every minute.
    """
    now = resolve_now(ticker, as_of)
    event_time = col("time")
    return (
        ticker.filter((event_time > now - lookback) & (event_time <= now))
        .agg(count("sequence").alias("num_messages"))
        .select(
            now.alias("checked_at"),
            "num_messages",
            _alert_state("num_messages", min_messages),
        )
    )


def minute_checks(ticker: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``num_messages`` and the ``newest`` timestamp for each ``checked_at`` that has ticks.

    Each check covers the minute up to and including ``checked_at``.
    """
    # Shifting every tick's timestamp would cost 10x as much as shifting these partial aggregates.
    return (
        ticker.withColumn("minute", bucket("time", MINUTE))
        .groupBy(*keys, "minute", expr("time = minute AS on_the_minute"))
        .agg(count("sequence").alias("num_messages"), F.max("time").alias("newest"))
        .groupBy(*keys, ceil_time("newest", MINUTE).alias("checked_at"))
        .agg(
            F.sum("num_messages").alias("num_messages"), F.max("newest").alias("newest")
        )
    )


def staleness_history(ticker: DataFrame, min_messages: int = 1) -> DataFrame:
    """Replay the one-minute alert at every minute boundary from the first tick to the last."""
    minute_stats = minute_checks(ticker)
    start = ceil_time("earliest", MINUTE)
    stop = col("latest") + MICROSECOND
    check_times = build_spine(
        time_bounds(minute_stats, "newest"), start, stop, MINUTE, "checked_at"
    )
    # Deriving `checked_at` from `newest` stops this branch pruning it, so the scan is reused.
    counts = minute_stats.select(
        ceil_time("newest", MINUTE).alias("checked_at"), "num_messages"
    )
    return fill_gaps(check_times, counts).select(
        "*", _alert_state("num_messages", min_messages)
    )


def check_product_staleness(
    ticker: DataFrame,
    products: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = MINUTE,
    min_messages: int = 1,
) -> DataFrame:
    """Evaluate the staleness alert for each online product.

    ``silent_seconds`` is the time since the product's last message, or null if it has none.
    """
    now = resolve_now(ticker, as_of)
    activity = (
        ticker.filter(col("sequence").isNotNull() & (col("time") <= now))
        .groupBy("product_id")
        .agg(
            F.max("time").alias("last_time"),
            count_if(col("time") > now - lookback).alias("recent_messages"),
        )
    )
    return (
        products.filter("status = 'online'")
        .join(activity, "product_id", "left")
        .withColumn("silence", now - col("last_time"))
        .selectExpr(
            "product_id",
            "last_time",
            "silence div INTERVAL 1 SECOND AS silent_seconds",
            "coalesce(recent_messages, 0) AS recent_messages",
        )
        .select("*", _alert_state("recent_messages", min_messages))
    )


def hourly_lateness(ticker: DataFrame) -> DataFrame:
    """Compute exact delay quantiles and counts of early and late rows per arrival hour.

    A row is late if it arrived after its event-time minute ended, revising that minute's results.
    """
    delays = (
        ticker.select("time", "received_at", bucket("time", MINUTE).alias("minute"))
        .withColumn("late", bucket("received_at", MINUTE) > col("minute"))
        .withColumn("hour", bucket("received_at", HOUR))
        .withColumn("delay", micros_between("time", "received_at"))
    )
    count_conditions = {
        "num_early": expr("received_at < time"),
        "num_late": col("late"),
    }
    return exact_quantiles(
        delays, ["hour"], "delay", _DELAY_QUANTILES, counts=count_conditions
    ).select("hour", "num_rows", *count_conditions, *_DELAY_QUANTILES)
