"""Merge overlapping or nearby time spans."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Merge each key's spans (``first_time`` to ``last_time``) that are at most ``max_gap`` apart.

    ``measures`` aggregate the merged spans, and the result can be merged again with more spans.
    Each key's spans are sorted in one task, so pass one span per time bucket rather than raw rows:
    the input size then scales with the time range instead of the event volume.
    """
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("_breaks", col("first_time") > max_previous_end + max_gap)
        .withColumn("_span", count_if("_breaks").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *measures,
        )
        .drop("_span")
    )
