"""Data quality tests and audits for the capture in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import day_of
from tickloom.functions.trades import SIDES
from tickloom.quality import checks, market_data, reconcile
from tickloom.sources.capture import read_messages, read_table


def dq_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls in the raw table's required columns, per ingestion date.

    Every column is reported for every day to help identify when an issue started.
    """
    ticker_df = read_table(spark, sf_dir, "ticker").withColumn(
        "day", day_of("received_at")
    )
    return checks.null_counts(ticker_df, checks.REQUIRED_COLUMNS, by=["day"])


def dq_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate sequence numbers and trade ids.

    Each value's product count distinguishes a redelivery from two products sharing an id.
    """
    return checks.duplicate_ids(read_table(spark, sf_dir, "ticker"))


def dq_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ``side`` values other than buy and sell, with their first and last received times.

    Matching is exact, so differences in case or whitespace fail. Nulls pass.
    """
    seen_aggs = [
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    ]
    return checks.unaccepted_values(
        read_table(spark, sf_dir, "ticker"), "side", SIDES, seen_aggs
    )


def dq_product_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored product ids that are malformed or not listed on the exchange.

    Trades with these ids are silently dropped by every report that joins to the products table.
    """
    return market_data.invalid_product_ids(
        read_table(spark, sf_dir, "ticker"), read_table(spark, sf_dir, "products")
    )


def dq_market_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ticks with invalid prices, sizes, quotes or trailing statistics, per product."""
    return market_data.market_rule_violations(read_table(spark, sf_dir, "ticker"))


def price_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find trades that deviate more than 5 percent from their product's hourly median price.

    A single outlier can distort an interval's VWAP, whereas the median is robust to it.
    """
    return market_data.spikes(read_table(spark, sf_dir, "ticker"))


def reported_24h_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the captured 24-hour volume, low and high at each trade, alongside reported volume.

    Coverage well below 1 indicates that the capture is missing trades.
    """
    return market_data.trailing_audit(read_table(spark, sf_dir, "ticker"))


def feed_table_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the feed trades that are matched, mismatched or missing in the raw table, per product."""
    return reconcile.reconcile_feed(
        read_messages(spark, sf_dir), read_table(spark, sf_dir, "ticker")
    )
