"""Exact quantiles for groups of any size.

Spark's exact percentile collects a group's distinct values in one task's memory. Here a coarse
histogram first locates the narrow bucket containing each quantile, and only that bucket is sorted.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    expr,
    lag,
    lit,
    when,
)

from tickloom.operators.joins import join_summary

# A histogram bucket (cell) spans 1/4096 of its values' magnitude.
_CELLS_PER_LOG_UNIT = 4096
# No positive double has a natural logarithm below -745.
_LOG_OFFSET = 746


def _log_bucket(value_col: str) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value_col``."""
    magnitude = f"floor((ln(abs({value_col})) + {_LOG_OFFSET}) * {_CELLS_PER_LOG_UNIT})"
    return expr(f"coalesce(bigint(sign({value_col})) * {magnitude}, 0)")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    weight_col: str | None = None,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact quantiles per group.

    Quantile ``q`` is the smallest value with at least a fraction ``q`` of the rows at or below it.
    If ``weight_col`` is given, rows are weighted by it; weights must be positive. Keys and values
    must not be null. The result has the keys, ``num_rows``, ``total_weight``, a column per
    quantile, and the number of rows matching each condition in ``counts``.
    """
    counts = {"num_rows": lit(True), **(counts or {})}
    bucketed_df = df.select(
        *keys,
        value_col,
        _log_bucket(value_col).alias("_cell"),
        (col(weight_col) if weight_col else lit(1)).alias("_weight"),
        *(condition.alias(name) for name, condition in counts.items()),
    )
    weight_sum = F.sum("_weight").alias("_weight")

    def reaches_quantile(cumulative_weight: Column, q: Fraction) -> Column:
        return cumulative_weight * q.denominator >= col("total_weight") * q.numerator

    bucket_window = Window.partitionBy(*keys).orderBy("_cell")
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram_df = bucketed_df.groupBy(*keys, "_cell").agg(
        weight_sum, *(count_if(name).alias(name) for name in counts)
    )
    histogram_df = histogram_df.select(
        *keys,
        "_cell",
        F.sum("_weight").over(bucket_window).alias("_through"),
        F.sum("_weight").over(group_window).alias("total_weight"),
        *(F.sum(name).over(group_window).alias(name) for name in counts),
    ).withColumn("_before", lag("_through", default=0).over(bucket_window))
    contains_quantile = {
        name: reaches_quantile(col("_through"), q)
        & ~reaches_quantile(col("_before"), q)
        for name, q in quantiles.items()
    }
    target_buckets_df = histogram_df.filter(
        array_contains(array(*contains_quantile.values()), True)
    )

    value_window = Window.partitionBy(*keys, "_cell").orderBy(value_col)
    value_weights_df = (
        join_summary(bucketed_df.drop(*counts), target_buckets_df, [*keys, "_cell"])
        .groupBy(*target_buckets_df.columns, value_col)
        .agg(weight_sum)
        .withColumn(
            "_below",
            col("_before") + (F.sum("_weight").over(value_window) - col("_weight")),
        )
    )
    # Quantile q is the largest value with less than a fraction q of the weight below it.
    quantile_aggs = [
        F.max(
            when(
                contains_quantile[name] & ~reaches_quantile(col("_below"), q),
                col(value_col),
            )
        ).alias(name)
        for name, q in quantiles.items()
    ]
    return value_weights_df.groupBy(*keys, *counts, "total_weight").agg(*quantile_aggs)
