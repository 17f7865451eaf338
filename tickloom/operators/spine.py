"""Gap-free time series: time bounds, spine generation and zero-filling of missing buckets."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, lag, least, lit

from tickloom.functions.clock import (
    MICROSECOND,
    interval_sql,
    micros_between,
    time_literal,
)

# Long ranges are generated in chunks of this many buckets to limit array size.
_SPINE_CHUNK_SIZE = 1440


def resolve_now(
    df: DataFrame, as_of: datetime | None, time_col: str = "time"
) -> Column:
    """Return ``as_of``, or else the latest time in ``df``, as a literal for predicate pushdown."""
    return time_literal(as_of or df.agg(F.max(time_col)).first()[0])


def time_bounds(
    sums_df: DataFrame, time_col: str, as_of: datetime | None = None
) -> DataFrame:
    """Return one row with an aggregate's ``earliest`` and ``latest`` time; null if it is empty.

    If ``as_of`` is given, it is truncated to the minute and used as ``latest``.
    """
    # Comparing whole rows prevents column pruning on this branch of the plan, so it reuses the
    # aggregate's shuffle from the branch that reads the sums and trades are scanned only once.
    row_sql = f"struct({time_col} AS _at, {', '.join(sums_df.columns)})"
    bounds_df = sums_df.selectExpr(
        f"min({row_sql})._at AS earliest", f"max({row_sql})._at AS latest"
    )
    if as_of is None:
        return bounds_df
    return bounds_df.withColumn(
        "latest", time_literal(as_of.replace(second=0, microsecond=0))
    )


def _explode_range(start: str, stop: str, step: str) -> str:
    inclusive_end = f"{stop} - {interval_sql(MICROSECOND)}"
    return f"explode(if({start} < {stop}, sequence({start}, {inclusive_end}, {step}), NULL))"


def build_spine(
    ranges_df: DataFrame,
    start: Column,
    stop: Column,
    width: timedelta,
    output_col: str,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Expand each input row into buckets of ``width`` from ``start`` up to but excluding ``stop``.

    The result has ``keep_cols`` and the bucket start as ``output_col``. A range that is empty or
    has a null bound produces no rows. Chunks are repartitioned across tasks because a single
    outlier timestamp can extend a range over decades.
    """
    step = interval_sql(width)
    chunk_step = interval_sql(width * _SPINE_CHUNK_SIZE)
    bounds_df = ranges_df.select(*keep_cols, start.alias("_first"), stop.alias("_stop"))
    chunks_df = bounds_df.selectExpr(
        "*", f"{_explode_range('_first', '_stop', chunk_step)} AS _piece"
    )
    num_partitions = ranges_df.sparkSession.sparkContext.defaultParallelism
    chunks_df = chunks_df.repartition(num_partitions, "_piece", *keep_cols)
    buckets_sql = _explode_range("_piece", f"least(_piece + {chunk_step}, _stop)", step)
    return chunks_df.selectExpr(*keep_cols, f"{buckets_sql} AS {output_col}")


def fill_gaps(spine_df: DataFrame, sums_df: DataFrame) -> DataFrame:
    """Left join the spine to ``sums_df``, filling missing measures with 0."""
    join_keys = spine_df.columns
    # With a plain `=`, Spark would infer a filter on `sums_df` alone, which could then no longer
    # share its scan with the `time_bounds` that the spine was built from.
    join_condition = " AND ".join(f"spine.{key} <=> sums.{key}" for key in join_keys)
    measure_exprs = [
        f"coalesce(sums.{name}, 0) AS {name}"
        for name in sums_df.columns
        if name not in join_keys
    ]
    joined_df = spine_df.alias("spine").join(
        sums_df.alias("sums"), expr(join_condition), "left"
    )
    return joined_df.selectExpr("spine.*", *measure_exprs)


def fill_gaps_descending(
    sums_df: DataFrame, time_col: str, width: timedelta, stop: Column | None
) -> DataFrame:
    """Zero-fill the gaps in a single series and return it in descending order of ``time_col``.

    The series ends before ``stop``, which defaults to its last bucket. Only the existing buckets
    pass through a single task, to find where each gap ends. Each task then fills its own time
    range, which avoids both a join and the sampling pass of a global sort.
    """
    num_partitions = sums_df.sparkSession.sparkContext.defaultParallelism
    step = interval_sql(width)
    chunk_step = interval_sql(width * _SPINE_CHUNK_SIZE)
    desc_window = Window.orderBy(desc(time_col))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stop = F.max(time_col).over(full_window) if stop is None else stop
    gaps_df = sums_df.withColumns(
        {
            "_next": least(lag(time_col).over(desc_window), stop),
            "_stop": stop,
            "_span": micros_between(F.min(time_col).over(full_window), stop),
        }
    )
    relative_age = micros_between("_piece", "_stop") / col("_span")
    partition_id = least(floor(relative_age * num_partitions), lit(num_partitions - 1))
    measure_exprs = [
        f"if(_at = {time_col}, {name}, 0) AS {name}"
        for name in sums_df.columns
        if name != time_col
    ]
    return (
        gaps_df.selectExpr(
            "*", f"{_explode_range(time_col, '_next', chunk_step)} AS _piece"
        )
        .repartitionById(num_partitions, partition_id.cast("int"))
        .selectExpr(
            "*",
            f"{_explode_range('_piece', f'least(_piece + {chunk_step}, _next)', step)} AS _at",
        )
        .selectExpr(f"_at AS {time_col}", *measure_exprs)
        .sortWithinPartitions(desc(time_col))
    )
