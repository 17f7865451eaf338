"""An exponentially weighted moving average (EWMA), computed block by block."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    first,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from tickloom.functions.clock import bucket
from tickloom.storage.scratch import materialize

# Weights within a block span at most this many orders of magnitude, well within a double's range.
_MAX_DECADES = 100
_MAX_BLOCK_ROWS = 100_000


def ewma(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: timedelta,
    value_col: str,
    alpha: float,
    output_col: str = "smoothed",
) -> DataFrame:
    """Add the EWMA ``alpha * value + (1 - alpha) * previous``, seeded with each key's first value.

    ``df`` must have at most one row per key and bucket of ``width``. The recurrence is linear, so
    a block maps its initial average ``s`` to ``s * decay + gain``. Blocks are computed in parallel,
    and only their (decay, gain) pairs are combined sequentially. History is never truncated.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    block_rows = min(_MAX_BLOCK_ROWS, int(_MAX_DECADES / -math.log10(1 - alpha)))
    block_keys = [*keys, "_block"]
    running_window = Window.partitionBy(*block_keys).orderBy(time_col)
    decay = col("_decay")
    coefficients_df = (
        materialize(df)
        .withColumn("_block", bucket(time_col, width * block_rows))
        .withColumn("_decay", F.pow(lit(1 - alpha), row_number().over(running_window)))
        .withColumn(
            "_gain", decay * F.sum(alpha * col(value_col) / decay).over(running_window)
        )
    )

    blocks_df = coefficients_df.groupBy(*block_keys).agg(
        min_by(value_col, time_col).alias("_opening"),
        max_by(struct("_decay", "_gain"), time_col).alias("_effect"),
    )
    block_window = Window.partitionBy(*keys).orderBy("_block")
    initial_avg = aggregate(
        collect_list("_effect").over(
            block_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        first("_opening").over(block_window),
        lambda acc, block: acc * block["_decay"] + block["_gain"],
    )
    initial_avgs_df = blocks_df.select(*block_keys, initial_avg.alias("_entry"))
    return coefficients_df.join(initial_avgs_df, block_keys).selectExpr(
        *df.columns, f"_entry * _decay + _gain AS {output_col}"
    )
