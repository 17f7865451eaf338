"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickloom.storage.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _process_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tickloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _process_folder()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out. It then gets a temporary folder that lasts
    as long as the process.
    """
    return f"{_scope.get() or _shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch folders that this thread allocated inside the block.

    DataFrames built inside the block must not be used after it exits.
    """
    folder = scratch_folder(spark, "job")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        FileSystem(spark, folder).remove(folder)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder`` or a new scratch folder, and read them back.

    This truncates the lineage and, unlike caching, survives executor loss.
    """
    spark = rows.sparkSession
    folder = folder or scratch_folder(spark, "step")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
