"""Incremental loads and backfill corrections for stored rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tickloom.functions.clock import MINUTE, bucket
from tickloom.operators.joins import join_summary
from tickloom.operators.rollup import roll_up
from tickloom.repair.trades import latest_versions
from tickloom.schemas import SUMS_SCHEMA, TRADE_KEY
from tickloom.storage.merging import MergingTable, rollup_table
from tickloom.storage.scratch import materialize
from tickloom.storage.table import Load


def product_rollup(spark: SparkSession, path: str) -> MergingTable:
    """Return the rollup table keyed by minute and product."""
    return rollup_table(spark, path, keys=["product_id"])


def merge_trades(
    rollup: MergingTable, ticker_df: DataFrame, batch_id: Load
) -> DataFrame:
    """Append the aggregates of ``ticker_df`` to ``rollup`` without rewriting existing rows.

    Idempotent per ``batch_id``. Returns the full rollup with the batch's ``action`` for each row:
    ``inserted``, ``updated`` or ``kept``.
    """
    appended_df = rollup.append(roll_up(ticker_df, MINUTE, ["product_id"]), batch_id)
    # The batch has one increment per key, so a key with multiple increments already existed.
    flagged_df = rollup.increments().unionByName(
        appended_df.select("minute", "product_id", lit(True).alias("loaded")),
        allowMissingColumns=True,
    )
    action = """CASE
        WHEN count(loaded) = 0 THEN 'kept'
        WHEN count(num_trades) > 1 THEN 'updated'
        ELSE 'inserted'
    END"""
    return flagged_df.groupBy("minute", "product_id").agg(
        *(F.sum(name).alias(name) for name in SUMS_SCHEMA.names),
        expr(action).alias("action")
    )


def backfill_corrections(ticker_df: DataFrame, backfill_df: DataFrame) -> DataFrame:
    """Compute the rollup increments that account for merging ``backfill_df`` into ``ticker_df``.

    A rollup processes only inserts, so it would double-count a replaced trade. These increments
    retract the replaced rows and add their replacements; unchanged trades cancel out exactly.
    Append the result to the rollup before merging the raw table to avoid a full rebuild.
    """
    latest_df = materialize(latest_versions(backfill_df))
    replaced_df = join_summary(
        ticker_df, latest_df.select(*TRADE_KEY), TRADE_KEY, "left_semi"
    )
    changes_df = latest_df.selectExpr("*", "1 AS sign").unionByName(
        replaced_df.selectExpr(*latest_df.columns, "-1 AS sign")
    )
    return (
        changes_df.groupBy(
            bucket("time", MINUTE).alias("minute"), "product_id", "price", "last_size"
        )
        .agg(F.sum("sign").alias("copies"))
        .filter("copies <> 0")
        .groupBy("minute", "product_id")
        .agg(
            expr("coalesce(sum(copies * last_size), 0) AS total_volume"),
            expr("coalesce(sum(copies * last_size * price), 0) AS total_volume_price"),
            expr("sum(if(last_size > 0, copies, 0)) AS num_trades"),
        )
    )
