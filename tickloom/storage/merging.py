"""Merge-on-read tables that store increments and compact them periodically.

The cost of a write depends only on its own rows, regardless of how old the affected keys are, so
late data never has to be dropped and no state store is needed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tickloom.schemas import SUMS_SCHEMA, TEXT, TIME, schema_of
from tickloom.storage.table import Days, Table


class MergingTable(Table):
    """A merge-on-read table that applies ``merge`` to all of its stored increments.

    ``merge`` must preserve the schema and give the same result on partially merged input. It must
    not combine rows from different days if the table has a ``time_column``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        time_column: str | None = None,
        order_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, time_column, order_by)
        self.merge = merge

    def increments(self, days: Days | None = None) -> DataFrame:
        """Return the unmerged rows, for callers that apply their own aggregation."""
        return super().read(days)

    def read(self, days: Days | None = None) -> DataFrame:
        """Return the merged rows. The result is the same before, during and after compaction."""
        return self.merge(self.increments(days))

    def _gathered(self, df: DataFrame) -> DataFrame:
        return self.clustered(self.merge(df))


def rollup_table(
    spark: SparkSession,
    path: str,
    time_column: str = "minute",
    keys: Sequence[str] = (),
    measures: StructType = SUMS_SCHEMA,
    earliest: Sequence[str] = (),
    latest: Sequence[str] = (),
) -> MergingTable:
    """Return an additive rollup table that sums ``measures`` by time bucket and string ``keys``.

    Optional timestamp columns are aggregated with min (``earliest``) or max (``latest``).
    """
    key_schema = schema_of(**{time_column: TIME}, **dict.fromkeys(keys, TEXT))
    schema = schema_of(
        key_schema, measures, **dict.fromkeys([*earliest, *latest], TIME)
    )
    cols_by_agg = {"sum": measures.names, "min": earliest, "max": latest}

    def merge(increments_df: DataFrame) -> DataFrame:
        exprs = [
            f"{agg}({name}) AS {name}"
            for agg, names in cols_by_agg.items()
            for name in names
        ]
        return increments_df.groupBy(*key_schema.names).agg(*map(expr, exprs))

    return MergingTable(spark, path, schema, merge, time_column, key_schema.names)
