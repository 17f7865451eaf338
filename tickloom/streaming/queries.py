"""Streaming queries over the capture in ``sf_dir``.

Each query streams all available capture data into tables under the scratch folder and returns the
contents of the resulting view.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import FIVE_MINUTES, bucket
from tickloom.plans.marts import with_vwap
from tickloom.schemas import TICKER_SCHEMA
from tickloom.sources.capture import read_table, stream_table
from tickloom.sources.files import replay_in_order
from tickloom.storage.scratch import scratch_folder
from tickloom.storage.table import Load, Table
from tickloom.streaming import watermarked
from tickloom.streaming.activity import ProductAlertsView, TradingBurstsView
from tickloom.streaming.books import OrderBookView
from tickloom.streaming.gaps import OpenGapsView
from tickloom.streaming.matches import MatchPairsView
from tickloom.streaming.runner import LiveView, await_query, start_foreach_batch
from tickloom.streaming.ticks import DistinctTicksView, LatestTickView
from tickloom.streaming.vwap import ClosedVwapView, SlidingVwapView, VwapDashboardView

WATERMARK_DELAY = "10 minutes"


def _materialize_view(view: type[LiveView], stream: DataFrame) -> DataFrame:
    spark = stream.sparkSession
    return view(spark, scratch_folder(spark, view.__name__)).catch_up(stream).read()


def _run_append_query(
    spark: SparkSession, sf_dir: str, final: Callable[..., DataFrame]
) -> DataFrame:
    """Run ``final`` on a replay of the capture in event-time order.

    Capture files are unordered, so a watermark would otherwise drop most of their rows as late.
    """
    trades = read_table(spark, sf_dir, "ticker").select("time", "price", "last_size")
    stream = final(replay_in_order(trades, "time"), WATERMARK_DELAY)
    root = scratch_folder(spark, "watermarked")
    query = watermarked.start_parquet_sink(stream, f"{root}/rows", f"{root}/checkpoint")
    await_query(query)
    if dropped := watermarked.count_dropped_by_watermark(query):
        raise RuntimeError(
            f"the replay came out of order, and {dropped} partial sums were dropped"
        )
    return spark.read.schema(stream.schema).parquet(f"{root}/rows")


def stream_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate redelivered ticks so that reconnects do not inflate volumes.

    Ticks are duplicates if all sixteen fields match, regardless of when they were received.
    """
    return _materialize_view(DistinctTicksView, stream_table(spark, sf_dir, "ticker"))


def stream_closed_vwap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each product's 5-minute VWAP once, after a ten-minute grace period.

    Intended for consumers that cannot handle updates. Late trades go to a side table.
    """
    view = ClosedVwapView(spark, scratch_folder(spark, "closed-vwap"))
    return view.catch_up(stream_table(spark, sf_dir, "ticker")).finish().read()


def stream_sliding_vwap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each product's VWAP over a one-hour window that slides every five minutes."""
    return _materialize_view(SlidingVwapView, stream_table(spark, sf_dir, "ticker"))


def stream_vwap_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve each product's VWAP chart for the last 24 hours from incremental aggregates."""
    return _materialize_view(VwapDashboardView, stream_table(spark, sf_dir, "ticker"))


def stream_trading_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each product's trades into bursts separated by more than a minute of inactivity.

    A late trade may merge two stored bursts.
    """
    return _materialize_view(TradingBurstsView, stream_table(spark, sf_dir, "ticker"))


def stream_product_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log when each product's one-minute staleness alert fires and recovers.

    Messages from any product advance the clock, so alerts still fire for inactive products.
    """
    return _materialize_view(ProductAlertsView, stream_table(spark, sf_dir, "ticker"))


def stream_open_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the trade IDs missing from both the live and the backfilled trades.

    The remaining gaps are the input to the next backfill.
    """
    live = stream_table(spark, sf_dir, "ticker")
    return _materialize_view(
        OpenGapsView, live.union(stream_table(spark, sf_dir, "ticker_backfill"))
    )


def stream_latest_ticker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a snapshot of the latest tick for each product."""
    return _materialize_view(LatestTickView, stream_table(spark, sf_dir, "ticker"))


def stream_match_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each match message to its tick, keeping matches whose tick never arrived.

    Both channels report every trade, so an unpaired match means the raw table is missing a tick.
    """
    return _materialize_view(
        MatchPairsView, stream_table(spark, sf_dir, "feed_messages")
    )


def stream_order_book(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the order book of each level2 subscription.

    A snapshot replaces a book, an update sets individual levels, and a size of 0 removes a level.
    """
    return _materialize_view(
        OrderBookView, stream_table(spark, sf_dir, "feed_messages")
    )


def watermarked_minutes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each minute's sums once, when the watermark has passed it."""
    return _run_append_query(spark, sf_dir, watermarked.final_minutes)


def watermarked_vwap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each 5-minute VWAP once, from minute windows chained in the same query."""
    return _run_append_query(spark, sf_dir, watermarked.final_vwap)
