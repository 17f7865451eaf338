"""Running sums, minima and maxima over a series that is too large for one task.

``Window.partitionBy(product)`` sends a product's whole history to one task. Here the series is
split into blocks instead. One window runs within each block, and a second, over the block totals,
computes the carry-in from the other blocks. Rows with the same position are aggregated into one
point, so duplicates cannot inflate a block.

The same operator finds neighbours (the ``max`` position before, the ``min`` after) and does as-of
lookups (the running ``max`` of a struct whose first field is the time).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, shiftright

from tickloom.functions.clock import MINUTE, SECOND, bucket
from tickloom.storage.scratch import materialize

# Row count above which a block is considered oversized.
BLOCK_ROWS_SETTING = "spark.tickloom.blockRows"
_BLOCK_ROWS = 100_000

_AGGREGATE = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINE = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows ``through``, ``before`` or ``after`` a point.

    Nulls are ignored, and the result is null if there are no non-null values.
    """

    kind: Literal["sum", "min", "max"]
    value: Column | str
    scope: Literal["through", "before", "after"] = "through"


@dataclass(frozen=True)
class Axis:
    """The non-null ``position`` column that orders a series, and its ``block`` expression.

    Blocks must be non-decreasing in the position. ``finer`` lists optional sub-block levels, each
    nested in the previous one. If given, block sizes are checked first, and all blocks are
    subdivided if any is oversized.
    """

    position: str
    block: Column
    finer: Sequence[Column] = ()


def time_axis(column: str) -> Axis:
    """Return an axis with one-minute blocks, subdivided into seconds if any is oversized."""
    return Axis(column, bucket(column, MINUTE), [bucket(column, SECOND)])


def id_axis(column: str) -> Axis:
    """Return an axis with blocks of 65,536 consecutive ids."""
    return Axis(column, id_block(column))


def id_block(column: str) -> Column:
    """Return the block index of ``column``, with 65,536 consecutive ids per block."""
    return shiftright(column, 16)


def _window_spec(
    partition_cols: Sequence[str], order_cols: Sequence[str], scope: str
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols)
    if scope == "through":
        return window.orderBy(order_cols[0])
    direction = desc if scope == "after" else asc
    return window.orderBy(*map(direction, order_cols)).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _add_carried_totals(
    local_df: DataFrame,
    carry_df: DataFrame,
    block_keys: Sequence[str],
    totals: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Combine each block's local ``totals`` with its carry-in, joining on ``block_keys``."""
    prefixed_df = carry_df.select(
        *block_keys, *(col(name).alias(f"_carried_{name}") for name in totals)
    )
    combined_exprs = {
        name: expr(_COMBINE[agg.kind].format(f"_carried_{name}", name))
        for name, agg in totals.items()
    }
    return (
        local_df.join(prefixed_df, list(block_keys))
        .withColumns(combined_exprs)
        .select(*local_df.columns)
    )


def _sibling_block_totals(
    blocks_df: DataFrame,
    block_keys: Sequence[str],
    totals: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each block, aggregate the preceding or following blocks with the same parent."""
    carry_exprs = {}
    for name, agg in totals.items():
        sibling_window = _window_spec(
            block_keys[:-1],
            block_keys[-1:],
            "after" if agg.scope == "after" else "before",
        )
        carry_exprs[name] = _AGGREGATE[agg.kind](name).over(sibling_window)
    return blocks_df.withColumns(carry_exprs)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    axis: Axis,
    totals: Mapping[str, RunningAggregate],
    at_point: Sequence[Column] = (),
    split_by: Sequence[str] = (),
    origin: str | None = None,
) -> DataFrame:
    """Compute running ``totals``, returning one row per ``keys``, position and ``split_by``.

    Args:
        df: The input series. It is read twice, so materialize it first if it is expensive.
        keys: Columns that identify independent series; they must not be null.
        axis: How a series is ordered and split into blocks.
        totals: The running aggregates, keyed by output column name.
        at_point: Aliased aggregates over only the rows of each point.
        split_by: Columns that split a position into several points. ``through`` covers the
            whole position; ``before`` and ``after`` order its points by these columns.
        origin: Name of an optional extra column holding the minimum position across all series.
    """
    block_keys, order_cols = [*keys, "_block"], [axis.position, *split_by]
    partial_aggs = [
        _AGGREGATE[agg.kind](agg.value).alias(name) for name, agg in totals.items()
    ]
    merge_aggs = [
        _AGGREGATE[agg.kind](name).alias(name) for name, agg in totals.items()
    ]
    df = df.withColumn("_block", axis.block)
    block_stats = (count("*").alias("_rows"), F.min(axis.position).alias("_first"))
    blocks_df, sub_block_cols = (
        df.groupBy(*block_keys).agg(*partial_aggs, *block_stats),
        [],
    )
    if axis.finer:
        blocks_df = materialize(blocks_df)
        max_block_rows = int(
            df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(_BLOCK_ROWS))
        )
        if blocks_df.filter(col("_rows") > max_block_rows).isEmpty():
            # Every block fits in a task, so the point aggregation and window can share one shuffle.
            df = df.repartition(*block_keys)
        else:
            sub_block_cols = [f"_block_{depth}" for depth in range(len(axis.finer))]
    for name, block in zip(sub_block_cols, axis.finer):
        df = df.withColumn(name, block)

    points_df = df.groupBy(*block_keys, *sub_block_cols, *order_cols).agg(
        *at_point, *partial_aggs
    )
    points_df = materialize(points_df) if sub_block_cols else points_df
    running_df = points_df.withColumns(
        {
            name: _AGGREGATE[agg.kind](name).over(
                _window_spec([*block_keys, *sub_block_cols], order_cols, agg.scope)
            )
            for name, agg in totals.items()
        }
    )
    if origin:
        running_df = running_df.withColumn(
            origin, blocks_df.agg(F.min("_first")).scalar()
        )
    carry_df = _sibling_block_totals(blocks_df, block_keys, totals)
    for name in sub_block_cols:
        local_df = _sibling_block_totals(
            points_df.groupBy(*block_keys, name).agg(*merge_aggs),
            [*block_keys, name],
            totals,
        )
        carry_df, block_keys = _add_carried_totals(
            local_df, carry_df, block_keys, totals
        ), [*block_keys, name]
    return _add_carried_totals(running_df, carry_df, block_keys, totals).drop(
        "_block", *sub_block_cols
    )
