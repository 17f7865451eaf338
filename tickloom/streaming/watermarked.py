"""Watermarked aggregations that use Spark's state store and emit each finalized window once.

The incremental views in this package accept arbitrarily late trades. These queries give that up for
append-only output and bounded state: a window is emitted when the latest trade time is ``delay``
past its end. Later arrivals are dropped, as reported by :func:`count_dropped_by_watermark`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, timestamp_micros, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import MICROSECOND, micros_between, time_literal
from tickloom.functions.trades import trade_sums
from tickloom.operators.rollup import sum_increments
from tickloom.plans.marts import with_vwap
from tickloom.schemas import SUMS_SCHEMA, TICK_SCHEMA
from tickloom.streaming.runner import create_stream_writer

# Spark's initial watermark is 1970 and would drop earlier rows, so time is measured from year 1.
_ORIGIN = datetime.min


def _window_start() -> Column:
    micros = unix_micros("window.start")
    return (time_literal(_ORIGIN) + micros * lit(MICROSECOND)).alias("minute")


def _aggregate_minute_windows(
    ticker: DataFrame, delay: str, keys: Sequence[str], drop_repeats: bool
) -> DataFrame:
    # Watermarks need a TIMESTAMP; converting via microseconds avoids using the session time zone.
    event_time = timestamp_micros(micros_between(time_literal(_ORIGIN), "time"))
    ticks = (
        ticker.filter("time IS NOT NULL")
        .withColumn("at", event_time)
        .withWatermark("at", delay)
    )
    if drop_repeats:
        ticks = ticks.dropDuplicatesWithinWatermark(TICK_SCHEMA.names)
    return ticks.groupBy(window("at", "1 minute"), *keys).agg(*trade_sums())


def final_minutes(
    ticker: DataFrame, delay: str, keys: Sequence[str] = (), drop_repeats: bool = False
) -> DataFrame:
    """Return a stream of finalized per-minute sums; ``drop_repeats`` deduplicates ticks first."""
    minutes = _aggregate_minute_windows(ticker, delay, keys, drop_repeats)
    return minutes.select(*keys, _window_start(), *SUMS_SCHEMA.names)


def final_vwap(
    ticker: DataFrame, delay: str, keys: Sequence[str] = (), drop_repeats: bool = False
) -> DataFrame:
    """Return a stream of finalized 5-minute VWAPs, aggregated from the one-minute windows."""
    minutes = _aggregate_minute_windows(ticker, delay, keys, drop_repeats)
    intervals = sum_increments(minutes, [window("window", "5 minutes"), *keys])
    return with_vwap(intervals.select("*", _window_start()), [*keys, "minute"])


def start_parquet_sink(
    stream: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append ``stream`` to Parquet files at ``path`` using Spark's exactly-once file sink."""
    return create_stream_writer(stream, checkpoint, every).format("parquet").start(path)


def count_dropped_by_watermark(query: StreamingQuery) -> int:
    """Count the partial aggregates of late trades dropped by the watermark in recent batches."""
    operators = (
        op for progress in query.recentProgress for op in progress["stateOperators"]
    )
    return sum(op["numRowsDroppedByWatermark"] for op in operators)
