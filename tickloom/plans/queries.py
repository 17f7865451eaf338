"""Model builds for the capture in ``sf_dir``. Output is written to the scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, floor_time
from tickloom.plans import build, marts
from tickloom.plans.staging import priced_trades, rebuild_staging, stage_trades
from tickloom.plans.views import register_stored_views
from tickloom.quality.reconcile import reconcile
from tickloom.sources.capture import read_table
from tickloom.storage.merging import rollup_table
from tickloom.storage.scratch import materialize, scratch_folder
from tickloom.storage.table import Load

DAILY_OVERVIEW = """
    SELECT *
    FROM (
        SELECT date(minute) AS day, count(*) AS num_intervals,
            count_if(num_trades = 0) AS empty_intervals, sum(num_trades) AS num_trades,
            if(sum(total_volume) > 0, sum(total_volume_price) / sum(total_volume), 0) AS vwap
        FROM vwap_5_minute
        GROUP BY day
    )
    LEFT JOIN (
        SELECT date(minute) AS day, min_by(minute, (-num_trades, minute)) AS peak_minute,
            max(num_trades) AS peak_trades
        FROM trades_per_minute
        GROUP BY day
    ) USING (day)
"""


def _read_staged_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stage_trades(read_table(spark, sf_dir, "ticker"))


def staging_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the staging table from all raw ticks, using more descriptive column names.

    No rows are filtered or modified. Staging decouples downstream models from feed column names.
    """
    return rebuild_staging(
        read_table(spark, sf_dir, "ticker"), scratch_folder(spark, "staging")
    )


def valid_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trades eligible for VWAP, with their time buckets and turnover.

    A trade is eligible if both its price and its size are positive.
    """
    return priced_trades(read_table(spark, sf_dir, "ticker"))


def minute_spine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every complete minute since the first trade, with a trade count of 0.

    Join aggregates to this spine so that minutes without trades appear as zeros instead of gaps.
    """
    bounds_df = read_table(spark, sf_dir, "ticker").agg(
        floor_time(F.min("time"), MINUTE).alias("earliest"),
        floor_time(F.max("time"), MINUTE).alias("latest"),
    )
    return marts.minute_series(bounds_df).selectExpr("minute", "0L AS num_trades")


def trades_per_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the per-minute table of volume, turnover and trade count.

    These measures are additive, so marts can derive any coarser grain without rescanning trades.
    """
    table = rollup_table(spark, scratch_folder(spark, "per-minute"))
    return table.replace(marts.minute_sums(_read_staged_trades(spark, sf_dir)))


def vwap_5_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the trading mart: gap-filled 5-minute VWAP, volume and trade count.

    Aggregates across all products. An interval without a positive volume has a VWAP of 0.
    """
    mart_df = marts.vwap_mart(marts.minute_sums(_read_staged_trades(spark, sf_dir)))
    return marts.mart_table(spark, scratch_folder(spark, "mart")).replace(mart_df)


def vwap_5_minute_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the trading mart with a gap-filled series for each listed product."""
    keys = ["product_id"]
    per_minute_df = marts.minute_sums(_read_staged_trades(spark, sf_dir), keys)
    mart_df = marts.product_vwap_mart(
        per_minute_df, read_table(spark, sf_dir, "products")
    )
    return marts.mart_table(spark, scratch_folder(spark, "product-mart"), keys).replace(
        mart_df
    )


def vwap_last_24h(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the dashboard's 5-minute VWAP over the 24 hours before the latest tick.

    Reads the raw table directly, includes only positive prices and sizes, and returns 288
    intervals, newest first.
    """
    return marts.trailing_vwap(read_table(spark, sf_dir, "ticker"))


def rollup_coarser_grains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 5-minute, hourly and daily VWAP per product using only the stored minute rollup."""
    return marts.roll_up_to_grains(read_table(spark, sf_dir, "minute_increments"))


def vwap_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mart intervals that do not match totals recomputed from the staged trades.

    An empty result means that reconciliation passed.
    """
    staged_df = _read_staged_trades(spark, sf_dir)
    return reconcile(
        materialize(marts.vwap_mart(marts.minute_sums(staged_df))), staged_df
    )


def model_build_and_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild all models and report the failures for each data test.

    Runs the not-null, uniqueness, accepted-values and mart reconciliation tests.
    """
    raw_df = read_table(spark, sf_dir, "ticker")
    return build.run_data_tests(
        build.build_models(raw_df, scratch_folder(spark, "models"))
    )
