"""Streaming view of order books."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.market import books
from tickloom.operators.layout import repartition_if_small
from tickloom.storage.merging import MergingTable
from tickloom.storage.table import Load
from tickloom.streaming.runner import LiveView


class OrderBookView(LiveView):
    """Maintains order book price levels per connection and product.

    Removed levels are kept as tombstones until the next snapshot, so that an older, late-arriving
    update cannot restore them.
    """

    follows_feed = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.levels = MergingTable(
            spark, f"{root}/levels", books.CHANGE_SCHEMA, books.changes_in_force
        )

    def apply(self, batch_df: DataFrame, batch_id: Load) -> None:
        self.levels.add(
            books.latest_changes(books.book_changes(repartition_if_small(batch_df))),
            batch_id,
        )

    def read(self) -> DataFrame:
        return books.open_levels(self.levels.increments())
