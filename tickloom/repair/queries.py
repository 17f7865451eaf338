"""Repair jobs for the capture in ``sf_dir``.

Each job works on a table in the scratch directory that is initialized from the captured files, so
the capture itself is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from tickloom.repair import rollups
from tickloom.schemas import TICKER_SCHEMA
from tickloom.sources.capture import read_table, table_path
from tickloom.storage.merging import MergingTable
from tickloom.storage.scratch import scratch_folder
from tickloom.storage.table import Load, Table


def _stored_rollup(spark: SparkSession, sf_dir: str) -> MergingTable:
    rollup = rollups.product_rollup(spark, scratch_folder(spark, "rollup"))
    rollup.adopt(table_path(sf_dir, "minute_increments"))
    return rollup


def _unidentified_trades_table(spark: SparkSession) -> Table:
    return Table(spark, scratch_folder(spark, "unidentified"), TICKER_SCHEMA)


def rollup_backfill_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the signed increments that align a minute rollup with the backfilled raw table."""
    return rollups.backfill_corrections(
        read_table(spark, sf_dir, "ticker"),
        read_table(spark, sf_dir, "ticker_backfill"),
    )


def rollup_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the rollup to one row per minute and product, and return the stored rows.

    Compaction reduces read cost without changing totals, even for concurrent readers.
    """
    rollup = _stored_rollup(spark, sf_dir)
    rollup.compact()
    return rollup.increments()


def rollup_merge_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the raw trades into the stored rollup and return it with each row's ``action``.

    A fixed batch id makes retries idempotent.
    """
    ticker_df = read_table(spark, sf_dir, "ticker")
    return rollups.merge_trades(
        _stored_rollup(spark, sf_dir), ticker_df, Load("ticker")
    )
