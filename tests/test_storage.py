"""Stored tables stay consistent across retries, failures and concurrent jobs."""

from datetime import date
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from tests.support import parse_utc, make_df, make_tick, values
from tickloom.storage.merging import rollup_table
from tickloom.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tickloom.storage.table import Load, Table

MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)
THREE_PARTITION_TICKS = [
    make_tick("09:00", 1.0),
    make_tick("2024-03-02 00:00", 2.0),
    make_tick(None, 3.0),
]


def collect_prices(df) -> list[float]:
    return [price for (price,) in values(df, "price")]


def negate_prices(df):
    return df.withColumn("price", -col("price"))


def test_rollup_compacts_fragmented_partitions_and_preserves_totals(spark, tmp_path):
    rollup = rollup_table(spark, str(tmp_path))
    rollup.compact_at = 3
    increment = {"total_volume": 0.5, "total_volume_price": 0.0, "num_trades": 1}
    minutes = [
        parse_utc("2024-03-02 00:00"),
        parse_utc("09:00"),
        parse_utc("09:00"),
        parse_utc("09:00"),
    ]
    row_counts = []
    for index, minute in enumerate(minutes):
        rollup.add(
            make_df(spark, [increment | {"minute": minute}], rollup.schema),
            Load("a", index),
        )
        row_counts.append(rollup.increments().count())
    assert row_counts == [1, 2, 3, 2]
    assert values(rollup.read()) == [
        (minutes[1], 1.5, 0.0, 3),
        (minutes[0], 0.5, 0.0, 1),
    ]


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in file


def test_scratch_folder_raises_on_cluster_without_checkpoint_folder():
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(spark, "step")


def test_scratch_files_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        folder = Path(scratch_folder(spark, "step"))
        materialize(outer_df, str(folder))
        assert folder.exists()
    assert not folder.exists() and outer_df.count() == 1
