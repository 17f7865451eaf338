"""Source-to-target reconciliation checks."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tickloom.functions.clock import FIVE_MINUTES, bucket
from tickloom.functions.trades import HAS_TRADE_KEY
from tickloom.ingest.decode import IS_TICK, decode_ticks
from tickloom.operators.joins import join_summary
from tickloom.schemas import TRADE_KEY
from tickloom.storage.scratch import materialize

VOLUME_TOLERANCE = 0.0001


def reconcile(
    mart_df: DataFrame, staged_df: DataFrame, tolerance: float = VOLUME_TOLERANCE
) -> DataFrame:
    """Return mart intervals whose trade count or volume differs from recomputed staging totals.

    The recomputation counts every row while the mart counts only positive sizes, so intervals
    with a null, zero or negative size are reported. Summing billions of sizes in a different order
    can change the result by more than ``tolerance``, so the worst-case floating-point error is
    added to the tolerance.
    """
    expected_df = staged_df.groupBy(
        bucket("trade_time", FIVE_MINUTES).alias("minute")
    ).agg(
        F.sum("last_size").alias("total_volume"),
        count("*").alias("num_trades"),
        (count("*") * F.sum(F.abs("last_size")) * sys.float_info.epsilon).alias(
            "rounding"
        ),
    )
    volumes_differ = expr("abs(mart_volume - total_volume) - rounding") >= tolerance
    return (
        mart_df.selectExpr(
            "minute", "total_volume AS mart_volume", "num_trades AS mart_trades"
        )
        .join(expected_df, "minute", "left")
        .fillna(0)
        .filter(expr("mart_trades <> num_trades") | volumes_differ)
        .drop("rounding")
    )


def reconcile_feed(messages_df: DataFrame, ticker_df: DataFrame) -> DataFrame:
    """Reconcile feed trades against the raw table and return outcome counts per product.

    A trade is ``matched`` if the raw table contains it with a price and size sent by the feed,
    ``differing`` if it is stored only with other values, and ``missing`` otherwise.
    """
    compare_cols = [*TRADE_KEY, "price", "last_size"]
    feed_df = materialize(
        decode_ticks(messages_df)
        .filter(f"{IS_TICK} AND {HAS_TRADE_KEY}")
        .select(*compare_cols)
    )
    trade_keys_df = feed_df.select(*TRADE_KEY).distinct()
    stored_df = join_summary(
        ticker_df.select(*compare_cols), trade_keys_df, TRADE_KEY, "left_semi"
    )
    is_stored = expr("bool_or(stored) AS stored")
    return (
        feed_df.withColumn("stored", lit(False))
        .unionByName(stored_df.withColumn("stored", lit(True)))
        .groupBy(*compare_cols)
        .agg(is_stored, expr("bool_or(NOT stored) AS delivered"))
        .groupBy(*TRADE_KEY)
        .agg(is_stored, expr("bool_or(stored AND delivered) AS matched"))
        .groupBy("product_id")
        .agg(
            expr("count(*) AS num_trades"),
            expr("count_if(matched) AS num_matched"),
            expr("count_if(stored AND NOT matched) AS num_differing"),
            expr("count_if(NOT stored) AS num_missing"),
        )
    )
