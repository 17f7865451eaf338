"""Monitoring queries over the capture in ``sf_dir``, using its latest tick as the current time."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.monitoring import completeness, freshness, listeners, redelivery
from tickloom.sources.capture import read_messages, read_table
from tickloom.storage.scratch import scratch_folder


def staleness_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the ingestion alert for every minute, firing if that minute has no messages.

    Replaying the alert over historical data shows how often it would have paged someone.
    """
    return freshness.staleness_history(read_table(spark, sf_dir, "ticker"))


def staleness_now(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the ingestion alert once, as of the latest trade.

    A completed capture must be scanned to find that timestamp. On a live table, the ``alert``
    command uses the wall clock instead and reads only the last minute.
    """
    return freshness.check_staleness(read_table(spark, sf_dir, "ticker"))


def product_staleness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag online products with no recent messages, including products that were never seen.

    The global alert misses a dropped subscription as long as any other product is still trading.
    """
    return freshness.check_product_staleness(
        read_table(spark, sf_dir, "ticker"), read_table(spark, sf_dir, "products")
    )


def arrival_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the delay between trade event time and arrival time per hour.

    The exact median and 99th percentile show how long to wait before trusting a minute's results.
    """
    return freshness.hourly_lateness(read_table(spark, sf_dir, "ticker"))


def trade_id_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ranges of missing trade ids per product.

    The exchange assigns consecutive trade ids per product, so this detects data loss too brief to
    show up in the ingestion rate.
    """
    return completeness.missing_trade_ids(read_table(spark, sf_dir, "ticker"))


def sequence_order_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each product's sequence numbers for duplicates, gaps and out-of-order arrivals.

    Duplicates suggest redelivery, and out-of-order arrivals suggest overlapping connections.
    Small gaps are normal.
    """
    return completeness.sequence_audit(read_table(spark, sf_dir, "ticker"))


def heartbeat_missed_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how far each connection's ticks lag behind the trade ids in its heartbeats.

    Lag distinguishes a stalled connection from an inactive market.
    """
    return completeness.heartbeat_lag(read_messages(spark, sf_dir))


def listener_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listener's hourly traffic, rejections, exchange errors and maximum delay."""
    return listeners.hourly_metrics(read_messages(spark, sf_dir))


def listener_downtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the intervals that need a backfill because a listener had no open connection."""
    return listeners.downtime(read_table(spark, sf_dir, "feed_messages"))


def approx_distinct_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store hourly sketches and return estimated distinct trade counts per hour and day.

    A row count well above the estimate indicates redelivery. This check shuffles no trade ids.
    """
    table = redelivery.sketch_table(spark, scratch_folder(spark, "sketches"))
    table.append(redelivery.hourly_sketches(read_table(spark, sf_dir, "ticker")))
    return redelivery.estimate_distinct_trades(table.increments())
