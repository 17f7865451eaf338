"""Staging model and trade-level base views for analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from tickloom.functions.clock import FIVE_MINUTES, MINUTE, bucket_or_null, day_of
from tickloom.functions.trades import HAS_POSITIVE_PRICE_AND_SIZE
from tickloom.operators.joins import join_summary
from tickloom.operators.layout import estimate_scan_tasks
from tickloom.schemas import TICK_SCHEMA, schema_of
from tickloom.storage.table import Load, Table

# Maps ambiguous raw column names to their staging names.
COLUMN_RENAMES = {"sequence": "sequence_id", "time": "trade_time"}

# In staging, the bid and ask price columns precede their size columns.
_QUOTE_COLUMNS = ("best_bid", "best_ask", "best_bid_size", "best_ask_size")
_RAW_COLUMNS = (
    *(name for name in TICK_SCHEMA.names if name not in _QUOTE_COLUMNS),
    *_QUOTE_COLUMNS,
)

STAGING_SCHEMA = schema_of(
    **{
        COLUMN_RENAMES.get(name, name): TICK_SCHEMA[name].dataType
        for name in _RAW_COLUMNS
    }
)


def stage_trades(raw_df: DataFrame) -> DataFrame:
    """Map batch or streaming ticks to the staging schema without changing rows or values."""
    return raw_df.withColumnsRenamed(COLUMN_RENAMES).select(*STAGING_SCHEMA.names)


def staging_table(spark: SparkSession, path: str) -> Table:
    """Return the staging table, sorted by trade time."""
    return Table(spark, path, STAGING_SCHEMA, "trade_time", ["trade_time"])


def rebuild_staging(raw_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the staging table at ``path`` from ``raw_df`` and return its contents."""
    return staging_table(raw_df.sparkSession, path).replace(
        stage_trades(raw_df), estimate_scan_tasks(raw_df)
    )


def delete_retracted_rows(
    staging: Table, retracted_df: DataFrame, batch_id: Load
) -> None:
    """Delete one occurrence of each retracted row from ``staging``. Idempotent per ``batch_id``.

    Only affected day partitions are rewritten, and only rows with a matching hash are compared.
    """
    days = {
        day for (day,) in retracted_df.select(day_of("trade_time")).distinct().collect()
    }
    row_hash = xxhash64(*STAGING_SCHEMA.names).alias("digest")
    retracted_hashes_df = retracted_df.select(
        row_hash, lit(True).alias("suspect")
    ).distinct()

    def remove_retracted(stored_df: DataFrame) -> DataFrame:
        flagged_df = join_summary(
            stored_df.select("*", row_hash), retracted_hashes_df, ["digest"], "left"
        )
        retained_df = (
            flagged_df.filter("suspect")
            .select(*STAGING_SCHEMA.names)
            .exceptAll(retracted_df)
        )
        return (
            flagged_df.filter("suspect IS NULL")
            .select(*STAGING_SCHEMA.names)
            .union(retained_df)
        )

    if days:
        staging.rewrite(remove_retracted, days, batch_id)


def priced_trades(raw_df: DataFrame) -> DataFrame:
    """Return ticks with a positive price and size, adding minute, 5-minute period and turnover."""
    return (
        raw_df.filter(HAS_POSITIVE_PRICE_AND_SIZE)
        .withColumn("minute", bucket_or_null("time", MINUTE))
        .withColumn("period", bucket_or_null("time", FIVE_MINUTES))
        .selectExpr(
            "product_id",
            "trade_id",
            "time AS trade_time",
            "minute",
            "period",
            "price",
            "last_size",
            "price * last_size AS notional",
        )
    )
