"""Incremental views of deduplicated ticks and the latest tick per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit

from tickloom.functions.trades import HAS_PRODUCT_AND_TIME
from tickloom.ingest.tables import raw_table
from tickloom.operators.ordering import greatest_rows
from tickloom.schemas import TICK_SCHEMA, TICKER_SCHEMA
from tickloom.storage.table import Load, Table
from tickloom.streaming.lookback import read_nearby_rows
from tickloom.streaming.runner import LiveView


class DistinctTicksView(LiveView):
    """Deduplicated ticks, with no limit on how late a duplicate can arrive.

    ``dropDuplicates`` would have to keep every tick ever seen in the state store. A duplicate has
    the same ``time`` as its original, so the time-ordered output table serves as the lookup index.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ticks = raw_table(spark, f"{root}/ticks", TICK_SCHEMA)

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select(*TICK_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: Load) -> None:
        flagged = batch.withColumn("stored", lit(False))
        if self.ticks.folders():
            existing = read_nearby_rows(
                self.ticks, batch, ["sequence", "trade_id", "time"]
            )
            flagged = flagged.unionByName(existing.withColumn("stored", lit(True)))
        ticks = flagged.groupBy(*TICK_SCHEMA.names).agg(
            bool_or("stored").alias("stored")
        )
        self.ticks.add(ticks.filter("NOT stored"), batch_id)

    def read(self) -> DataFrame:
        return self.ticks.read()


class LatestTickView(LiveView):
    """The latest tick per product. A late tick with an older event time never overwrites it."""

    _RECENCY = ("time", "sequence", "received_at")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.snapshot = Table(spark, f"{root}/snapshot", TICKER_SCHEMA)

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.filter(HAS_PRODUCT_AND_TIME).select(*TICKER_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: Load) -> None:
        def upsert(existing: DataFrame) -> DataFrame:
            return greatest_rows(
                batch.unionByName(existing), ["product_id"], self._RECENCY
            )

        self.snapshot.rewrite(upsert, load=batch_id)

    def read(self) -> DataFrame:
        return self.snapshot.read()
