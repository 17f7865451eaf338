"""Redelivery detection: row counts and distinct trade estimates from mergeable hourly sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from tickloom.functions.clock import DAY, HOUR, bucket, floor_time
from tickloom.functions.trades import HAS_TRADE_KEY
from tickloom.schemas import LONG, TIME, TRADE_KEY, schema_of
from tickloom.storage.merging import MergingTable

# HyperLogLog with 2**16 registers: at most 64 kB per sketch, with a standard error of 0.4 percent.
_REGISTER_BITS = 16

_SKETCHES = schema_of(hour=TIME, num_rows=LONG, sketch=BinaryType())


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("num_rows").alias("num_rows"), hll_union_agg("sketch").alias("sketch")
    )


def sketch_table(spark: SparkSession, path: str) -> MergingTable:
    """Return the table of hourly sketches. Sketches of late-arriving rows can be appended."""
    return MergingTable(
        spark, path, _SKETCHES, lambda df: _merge_sketches(df, "hour"), "hour"
    )


def hourly_sketches(ticker: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of trade keys per hour."""
    return (
        ticker.filter(HAS_TRADE_KEY)
        .groupBy(bucket("time", HOUR).alias("hour"))
        .agg(
            count("*").alias("num_rows"),
            hll_sketch_agg(xxhash64(*TRADE_KEY), _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_trades(sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into row counts and distinct trade estimates per hour and per day."""
    grains = create_map(lit("hour"), "hour", lit("day"), floor_time("hour", DAY))
    period_sketches = sketches.select(
        "*", explode(grains).alias("grain", "period_start")
    )
    return _merge_sketches(period_sketches, "grain", "period_start").selectExpr(
        "grain",
        "period_start",
        "num_rows",
        "hll_sketch_estimate(sketch) AS distinct_trades",
    )
