"""Skew-tolerant joins between raw rows and a per-key summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tickloom.storage.filesystem import FileSystem
from tickloom.storage.scratch import materialize, scratch_folder

BROADCAST_SETTING = "spark.tickloom.broadcastBytes"
_BROADCAST_BYTES = 10 * 2**20
# Regular keys compress extremely well, so the row count is also checked above this size.
_TINY_BYTES = 2**17
_BROADCAST_ROWS = 1_000_000
_SLOTS_PER_TASK = 16


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    counted_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a summary with few rows per key, using an inner, left, semi or anti join.

    The summary is materialized to measure its size. Up to ``spark.tickloom.broadcastBytes`` and a
    million rows, it is broadcast to avoid shuffling ``df``; otherwise :func:`salted_join` is used.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "summary")
    materialized_df = materialize(summary_df, folder)
    size_bytes = FileSystem(spark, folder).size(folder)
    max_bytes = int(spark.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))
    if size_bytes <= max_bytes and (
        size_bytes <= _TINY_BYTES or materialized_df.count() <= _BROADCAST_ROWS
    ):
        return df.join(broadcast(materialized_df), list(join_keys), how)
    return salted_join(df, materialized_df, join_keys, how, counted_by)


def find_unmatched_candidates(
    df: DataFrame, candidates_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the candidates (one per key) whose keys are absent from the much larger ``df``.

    A direct anti join would shuffle all of ``df``; this shuffles only rows that match a candidate.
    """
    matched_df = join_summary(
        df.select(*join_keys), candidates_df.select(*join_keys), join_keys, "left_semi"
    )
    return candidates_df.join(matched_df.distinct(), list(join_keys), "left_anti")


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    counted_by: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its share of ``df``.

    Keys are hashed into a fixed number of slots, so counting them needs only a minimal shuffle.
    A slot is hot if it exceeds one shuffle partition's share of the rows. There are therefore
    fewer hot slots than partitions, so they are safe to broadcast, and only their summary rows are
    replicated. If a summary column already holds the row count of every frequent key, pass it as
    ``counted_by`` to skip the counting pass over ``df``.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = pmod(xxhash64(*join_keys), lit(num_partitions * _SLOTS_PER_TASK)).alias(
        "_slot"
    )
    count_source_df, row_count = (
        (summary_df, F.sum(counted_by)) if counted_by else (df, count("*"))
    )
    counts_df = materialize(count_source_df.groupBy(slot).agg(row_count.alias("count")))
    num_salts = ceil(
        col("count") * num_partitions / counts_df.agg(F.sum("count")).scalar()
    )
    hot_slots_df = broadcast(
        counts_df.select("_slot", num_salts.alias("_salts")).filter("_salts > 1")
    )

    def add_salt_count(side_df: DataFrame) -> DataFrame:
        return (
            side_df.select("*", slot)
            .join(hot_slots_df, "_slot", "left")
            .fillna({"_salts": 1})
        )

    # The input partition id spreads out duplicate rows and is stable across task retries.
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = pmod(xxhash64(*hashable_cols, spark_partition_id()), col("_salts"))
    left_df = add_salt_count(df).withColumn("_salt", salt)
    right_df = add_salt_count(summary_df).withColumn(
        "_salt", expr("explode(sequence(0L, _salts - 1))")
    )
    temp_cols = ("_slot", "_salts")
    return (
        left_df.drop(*temp_cols)
        .join(right_df.drop(*temp_cols), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
