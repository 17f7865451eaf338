"""Incremental detection of missing trade IDs across live and backfilled trade streams."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, ntile

from tickloom.functions.trades import HAS_TRADE_KEY
from tickloom.operators.rollup import sum_increments
from tickloom.operators.running import RunningAggregate, id_axis, running_totals
from tickloom.operators.runs import id_runs
from tickloom.schemas import LONG, TEXT, TRADE_KEY, schema_of
from tickloom.storage.merging import MergingTable
from tickloom.storage.scratch import cached
from tickloom.storage.table import Load
from tickloom.streaming.runner import LiveView

_LEAST_ID, _GREATEST_ID = -(2**63), 2**63 - 1
_MAX_FILTER_BUCKETS = 128

_GAP_RANGE_SCHEMA = schema_of(product_id=TEXT, first_missing=LONG, last_missing=LONG)


def _sum_net_changes(changes: DataFrame) -> DataFrame:
    return sum_increments(changes, _GAP_RANGE_SCHEMA.names, ["change"]).filter(
        "change <> 0"
    )


def _subtract_ranges(ranges_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Subtract the runs of seen IDs in ``runs_df`` from the disjoint ranges in ``ranges_df``.

    Sweeps over range starts and run ends in ID order. Each remaining range begins at a range start
    or just after a run end, and extends to the next run or the end of the original range.
    """
    endpoints_df = ranges_df.withColumnRenamed("first_missing", "at").unionByName(
        runs_df.withColumnRenamed("last_id", "at"), allowMissingColumns=True
    )
    running_aggs = {
        "end": RunningAggregate("max", "last_missing"),
        "next": RunningAggregate("min", "first_id", "after"),
    }
    endpoint_aggs = [expr("count(first_id) > 0 AS seen")]
    return (
        running_totals(
            endpoints_df, ["product_id"], id_axis("at"), running_aggs, endpoint_aggs
        )
        .filter("end >= at")
        .selectExpr(
            "product_id",
            "if(seen, try_add(at, 1), at) AS first_missing",
            "least(end, next - 1) AS last_missing",
        )
        .filter("first_missing <= last_missing")
    )


def _build_min_id_filter(bounds_df: DataFrame) -> Column:
    """Build a size-bounded pushdown predicate that skips ranges below the batch's minimum IDs."""
    bucket = ntile(_MAX_FILTER_BUCKETS).over(Window.orderBy("product_id")).alias("band")
    buckets = bounds_df.select("*", bucket).groupBy("band")
    bucket_bounds = buckets.agg(
        F.min("product_id"), F.max("product_id"), F.min("low")
    ).collect()
    predicates = (
        col("product_id").between(min_product, max_product)
        & (col("last_missing") >= min_id)
        for _, min_product, max_product, min_id in bucket_bounds
    )
    return reduce(or_, predicates, lit(False))


class OpenGapsView(LiveView):
    """Tracks ranges of missing trade IDs between each product's minimum and maximum seen ID.

    Each product starts with one range covering all IDs, which incoming IDs split. The table logs +1
    for each opened range and -1 for each split or closed range, so a batch writes only its own
    changes and seen IDs are never stored. To consume multiple streams, pass their union.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        log_schema = schema_of(_GAP_RANGE_SCHEMA, change=LONG)
        self.unseen = MergingTable(
            spark,
            f"{root}/unseen",
            log_schema,
            _sum_net_changes,
            order_by=_GAP_RANGE_SCHEMA.names,
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(HAS_TRADE_KEY).select(*TRADE_KEY)

    def apply(self, batch_df: DataFrame, batch_id: Load) -> None:
        with (
            cached(id_runs(batch_df, ["product_id"], "trade_id")) as runs_df,
            cached(self._ranges_near(runs_df)) as overlapping_df,
        ):
            opened_df = _subtract_ranges(overlapping_df, runs_df).withColumn(
                "change", lit(1)
            )
            self.unseen.add(
                _sum_net_changes(
                    opened_df.union(overlapping_df.withColumn("change", lit(-1)))
                ),
                batch_id,
            )

    def _ranges_near(self, runs_df: DataFrame) -> DataFrame:
        bounds_df = runs_df.groupBy("product_id").agg(
            F.min("first_id").alias("low"), F.max("last_id").alias("high")
        )
        changes_df = (
            self.unseen.increments()
            .filter(_build_min_id_filter(bounds_df))
            .join(bounds_df, "product_id")
            .filter("first_missing <= high AND last_missing >= low")
            .drop("low", "high")
        )
        # The initial range is implicit rather than stored; a product's first batch logs its -1.
        initial_df = bounds_df.selectExpr(
            "product_id", f"{_LEAST_ID}L", f"{_GREATEST_ID}L", "1L"
        )
        return _sum_net_changes(changes_df.union(initial_df)).drop("change")

    def read(self) -> DataFrame:
        return (
            self.unseen.read()
            .filter(
                (col("first_missing") > _LEAST_ID)
                & (col("last_missing") < _GREATEST_ID)
            )
            .selectExpr(
                *_GAP_RANGE_SCHEMA.names,
                "try_subtract(last_missing + 1, first_missing) num_missing",
            )
        )
