"""Parquet tables with atomic, idempotent writes.

A plain overwrite deletes a table's data before the new rows exist, and a plain append duplicates
rows on retry. Here, every write goes to a new folder and then publishes a small manifest that
lists the table's current folders and committed batch IDs::

    inserts/<batch-id>/stored_day=2024-03-01/*.parquet
    rewrites/<level>-<id>/stored_day=2024-03-01/*.parquet
    manifests/0000000007.json

Readers get snapshot isolation because superseded folders are kept for a retention period. A
process only deletes files that it wrote itself. Like Spark's own streaming checkpoints, this
relies on atomic file system renames.
"""

import hashlib
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property, reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import StructType

from tickloom.functions.clock import day_of
from tickloom.operators.layout import partition_by_range, estimate_scan_tasks
from tickloom.storage.filesystem import FileSystem
from tickloom.storage.manifest import ConflictError, Manifest, Manifests

# UTC partition dates; None selects rows with a null timestamp.
Days = Collection[date | None]

DAY_COLUMN = "stored_day"
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"

# Number of folders with the same day and level that triggers compaction into the next level.
COMPACT_AT = 16
# How long a superseded folder is retained for in-flight readers.
RETENTION = timedelta(hours=12)

_UNPERSIST_INTERVAL = 15
_LAST_EXPIRED_DAY_KEY = "last expired day"
_DATA_SUBDIRS = ("changes", "inserts", "rewrites")
TABLE_SUBDIRS = (*_DATA_SUBDIRS, "drafts", "followers", "manifests")

# Per table, maps each folder written by this process to the time it was first found unreferenced.
_writes_by_table: defaultdict[str, dict[str, float | None]] = defaultdict(dict)


@dataclass(frozen=True)
class Load:
    """Idempotency key for a write: a source and its monotonically increasing batch number."""

    source: str
    number: int = 0

    @property
    def folder_name(self) -> str:
        """The output folder name for this batch, stable across retries."""
        return f"{_hash_name(self.source)}-{self.number:010d}"


@dataclass(frozen=True)
class ChangeSet:
    """The result of a rewrite whose inserts and retractions must propagate to downstream views."""

    kept: DataFrame
    inserted: DataFrame
    retracted: DataFrame


def _hash_name(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()[:16]


def _is_daily_partition(folder: str) -> bool:
    """Return whether ``folder`` is a daily partition."""
    return folder.rpartition("/")[2].startswith(f"{DAY_COLUMN}=")


def _parse_partition_date(folder: str) -> date | None:
    """Return the date of a daily partition folder, or None for the null partition."""
    partition_value = folder.rpartition("=")[2]
    return None if partition_value == _NULL_DAY else date.fromisoformat(partition_value)


class Table:
    """A versioned Parquet table at ``path``, empty until its first write.

    Rows are partitioned by the UTC date of ``time_column``, if set, so that a job can read or
    rewrite only the affected days. Files are sorted by ``order_by``, so that Parquet statistics
    allow data skipping within a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str | None = None,
        order_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time_column = time_column
        self.order_by = tuple(order_by)
        self.compact_at = COMPACT_AT
        self._drafted: set[str] = set()
        self.files = FileSystem(spark, path)
        self.manifests = Manifests(self.files, path)

    @cached_property
    def name(self) -> str:
        """The qualified path, used as the source key under which consumers track their version."""
        return self.files.qualified(self.path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.manifests.latest().version > 0

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``days``."""
        folders = self.folders(days)
        df = self.scan(folders)
        return (
            df
            if days is None or all(map(_is_daily_partition, folders))
            else df.filter(self._on(days))
        )

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders with the table's schema."""
        if not folders:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*nulls).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def folders(self, days: Days | None = None) -> list[str]:
        """Return the current data folders, optionally pruned to those that may contain ``days``."""
        return [
            folder
            for folder in self.manifests.latest().folders
            if days is None
            or not _is_daily_partition(folder)
            or _parse_partition_date(folder) in days
        ]

    def folders_with(
        self, row_filter: Callable[[DataFrame], DataFrame], columns: Sequence[str]
    ) -> list[str]:
        """Return the current folders that may have rows matching ``row_filter`` on ``columns``."""
        folders, matched = self.folders(), set()
        if daily_folders := list(filter(_is_daily_partition, folders)):
            name = regexp_extract("_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1)
            df = row_filter(
                self.scan(daily_folders).select(*columns, name.alias("folder"))
            )
            matched = {
                unquote(name) for (name,) in df.select("folder").distinct().collect()
            }
        return [
            f
            for f in folders
            if not _is_daily_partition(f) or "/".join(f.split("/")[-2:]) in matched
        ]

    def days(self, since: date = date.min) -> set[date]:
        """Return the partition dates on or after ``since``."""
        dates = {
            _parse_partition_date(folder)
            for folder in self.folders()
            if _is_daily_partition(folder)
        }
        return {day for day in dates if day is not None and day >= since}

    def fragmented_days(self) -> set[date | None]:
        """Return the partition dates that have more than one data folder."""
        folder_counts = Counter(
            _parse_partition_date(folder)
            for folder in self.folders()
            if _is_daily_partition(folder)
        )
        return {day for day, count in folder_counts.items() if count > 1}

    def latest_time(self) -> datetime | None:
        """Return the maximum timestamp, skipping all but the latest daily partition."""
        latest_day_df = self.scan(self.folders(sorted(self.days())[-1:]))
        return latest_day_df.agg(F.max(self.time_column)).first()[0]

    def latest_load(self, source: str) -> int | None:
        """Return the number of the last batch committed from ``source``, if any."""
        return self.manifests.latest().loads.get(source)

    def has(self, load: Load) -> bool:
        """Return whether ``load`` is committed. Only a source's latest batch may be retried."""
        latest = self.latest_load(load.source)
        if latest is not None and load.number < latest:
            raise ConflictError(
                f"{self.path} is at load {latest} and cannot go back to {load}"
            )
        return load.number == latest

    def append(self, rows: DataFrame, load: Load | None = None) -> DataFrame:
        """Append ``rows``, using ``load`` as the idempotency key, and return the stored rows.

        A retry returns the rows from the first attempt, so the next pipeline stage receives the
        same input no matter how often the pipeline is interrupted.
        """
        new_folders = self._write(
            rows, f"inserts/{load.folder_name if load else uuid4().hex}"
        )
        self._commit(new_folders, load=load, inserted=new_folders)
        return self.scan(new_folders)

    def add(self, rows: DataFrame, load: Load) -> DataFrame:
        """Call :meth:`append`, then auto-compact to limit the folder count under frequent writes.

        Compaction is tiered, so each row is rewritten only a logarithmic number of times.
        """
        appended_df = self.append(rows, load)
        while candidate := self._crowded_level():
            level, folders = candidate
            compacted_df = self._gathered(self._whole_rows(folders))
            new_folders = self._write(compacted_df, self._new_rewrite(level + 1))
            # A conflict is safe to ignore: another job has already rewritten the same rows.
            with suppress(ConflictError):
                self._commit(new_folders, folders)
        return appended_df

    def adopt(self, path: str) -> None:
        """Register existing Parquet data idempotently, without copying or ever modifying it."""
        self._commit([path], load=Load(f"adopted {path}"), inserted=[path])

    def mark(self, load: Load) -> None:
        """Commit ``load`` as an empty batch, creating the table if needed."""
        self._commit([], load=load)

    def replace(self, rows: DataFrame, tasks: int | None = None) -> DataFrame:
        """Overwrite the table with the :meth:`clustered` ``rows`` and return the stored rows."""
        old_folders = self.folders()
        new_folders = self._write(self.clustered(rows, tasks), self._new_rewrite())
        self._commit(
            new_folders, old_folders, inserted=new_folders, retracted=old_folders
        )
        return self.scan(new_folders)

    def compact(self, days: Days | None = None) -> None:
        """Compact small files into fewer sorted files, for ``days`` or the whole table."""
        self.rewrite(self._gathered, days)

    def clustered(self, rows: DataFrame, tasks: int | None = None) -> DataFrame:
        """Range-partition ``rows`` by ``order_by`` across ``tasks``, or rebalance if it is unset."""
        if not self.order_by:
            return rows.hint("rebalance")
        return partition_by_range(rows, self.order_by, tasks)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame | ChangeSet],
        days: Days | None = None,
        load: Load | None = None,
        folders: Sequence[str] | None = None,
    ) -> None:
        """Rewrite all rows, or those in ``days`` or ``folders``, with ``transform``.

        The rewrite is idempotent per ``load``, adds no shuffle and preserves concurrent appends.
        Downstream consumers only see its changes if ``transform`` returns a :class:`ChangeSet`.
        """
        if load and self.has(load):
            return
        old_folders = self.folders(days) if folders is None else folders
        existing_df = self._whole_rows(old_folders)
        fully_pruned = days is None or all(map(_is_daily_partition, old_folders))
        result = transform(
            existing_df if fully_pruned else existing_df.filter(self._on(days))
        )
        dfs, change_dfs = [result], []
        if isinstance(result, ChangeSet):
            dfs, change_dfs = [result.kept, result.inserted], [
                result.inserted,
                result.retracted,
            ]
        if not fully_pruned:
            dfs.append(existing_df.filter(~self._on(days)))
        output_df = reduce(
            DataFrame.union, (df.select(*self.schema.names) for df in dfs)
        )
        change_folders = [
            self._write(df, f"changes/{uuid4().hex}") for df in change_dfs
        ]
        self._commit(
            self._write(output_df, self._new_rewrite()),
            old_folders,
            load,
            *change_folders,
        )

    def expire(self, days: Collection[date]) -> None:
        """Drop the partitions for ``days``, except those with rows still pending for a consumer."""
        pending_days = {
            _parse_partition_date(folder)
            for folder in self._undelivered()[1]
            if _is_daily_partition(folder)
        }
        if expired := [
            folder
            for folder in self.folders(set(days) - pending_days)
            if _is_daily_partition(folder)
        ]:
            marker = Load(
                _LAST_EXPIRED_DAY_KEY,
                max(map(_parse_partition_date, expired)).toordinal(),
            )
            self._commit(
                [], expired, marker if marker.number > self._last_expired() else None
            )

    def refuse_expired(self, rows: DataFrame) -> None:
        """Raise :class:`ConflictError` if any of ``rows`` falls on or before the last expired day.

        Expired days cannot be repaired, as there is no record of which rows views have counted.
        """
        if expired_ordinal := self._last_expired():
            day = date.fromordinal(expired_ordinal).isoformat()
            if not rows.filter(day_of(self.time_column) <= day).isEmpty():
                raise ConflictError(f"{self.path} has expired through {day}")

    def add_follower(self, path: str) -> None:
        """Register the consumer with manifests at ``path`` so that its pending data is retained."""
        pointer_path = f"{self.path}/followers/{_hash_name(path)}"
        if not self.files.exists(pointer_path):
            self.files.write_text(
                staging_path := f"{self.path}/drafts/{uuid4().hex}", path
            )
            self.files.publish(staging_path, pointer_path)

    def changes_since(self, version: int) -> list[Manifest]:
        """Return the manifests after ``version``, in commit order."""
        latest_version = self.manifests.latest().version
        return [self.manifests.read(v) for v in range(version + 1, latest_version + 1)]

    def release(self, retention: timedelta = RETENTION) -> None:
        """Delete this process's old manifests and its folders unused for at least ``retention``."""
        owned_folders = _writes_by_table[self.path]
        now = time.monotonic()
        superseded = set(owned_folders).difference(self.folders())
        min_version, pending = self._undelivered()
        self.manifests.expire(min_version)
        for folder in superseded - pending:
            owned_folders[folder] = unused_since = owned_folders.get(folder) or now
            if now - unused_since >= retention.total_seconds():
                self._remove(folder)

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """Return data folders not referenced by any consumer or the last ``keep_versions`` versions.

        :meth:`release` cannot delete folders written by a process that has exited. A retention job
        may delete them once they appear in two calls further apart than the longest read or write.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        subdirs = [f"{self.path}/{subdir}" for subdir in _DATA_SUBDIRS]
        write_dirs = [
            f"{subdir}/{name}"
            for subdir in subdirs
            for name in self.files.names(subdir)
        ]
        folders = {
            folder
            for write_dir in write_dirs
            for folder in self._data_folders(write_dir)
        }
        retained = map(self.manifests.read, self.manifests.versions()[-keep_versions:])
        return sorted(
            folders.difference(*(m.folders for m in retained), self._undelivered()[1])
        )

    def _last_expired(self) -> int:
        return self.latest_load(_LAST_EXPIRED_DAY_KEY) or 0

    def _undelivered(self) -> tuple[int, set[str]]:
        """Return the minimum version across all consumers and the folders any of them still need."""
        versions = self.manifests.versions()
        pending = set()
        min_version = max(versions, default=0)
        for name in self.files.names(f"{self.path}/followers"):
            path = self.files.read_text(f"{self.path}/followers/{name}")
            state = Manifests(FileSystem(self.spark, path), path).latest()
            pending.update(state.inserted, state.retracted)
            # A build in progress has not recorded its version yet.
            fallback_version = (
                min(versions, default=1) - 1 if state.inserted else min_version
            )
            min_version = min(min_version, state.loads.get(self.name, fallback_version))
        for manifest in (self.manifests.read(v) for v in versions if v > min_version):
            pending.update(manifest.inserted, manifest.retracted)
        return min_version, pending

    def _whole_rows(self, folders: Sequence[str]) -> DataFrame:
        if missing := set(self.manifests.latest().columns) - set(self.schema.names):
            raise ConflictError(
                f"a rewrite of {self.path} would lose {', '.join(sorted(missing))}"
            )
        return self.scan(folders)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return self.clustered(rows, estimate_scan_tasks(rows))

    def _crowded_level(self) -> tuple[int, list[str]] | None:
        groups = defaultdict(list)
        for folder in self.folders():
            subdir, _, name = folder.removeprefix(f"{self.path}/").partition("/")
            level = "0" if subdir == "inserts" else name.partition("-")[0]
            if subdir in _DATA_SUBDIRS and level.isdigit():
                groups[
                    int(level),
                    _is_daily_partition(folder) and _parse_partition_date(folder),
                ].append(folder)
        candidates = (key for key in groups if len(groups[key]) >= self.compact_at)
        return min(
            ((level, groups[level, day]) for level, day in candidates), default=None
        )

    @staticmethod
    def _new_rewrite(level: int | str = "whole") -> str:
        return f"rewrites/{level}-{uuid4().hex}"

    def _on(self, days: Days) -> Column:
        day_filter = day_of(self.time_column).isin(
            [day.isoformat() for day in days if day]
        )
        return when(col(self.time_column).isNull(), None in days).otherwise(day_filter)

    def _write(self, rows: DataFrame, name: str) -> list[str]:
        """Write ``rows`` under ``name``, unless an earlier attempt did, and return the folders."""
        target_path = f"{self.path}/{name}"
        staging_path = f"{self.path}/drafts/{uuid4().hex}"
        if self.files.exists(target_path):
            return self._data_folders(target_path)
        rows = rows.selectExpr(
            *(
                f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )
        partition_cols = [DAY_COLUMN] if self.time_column else []
        if partition_cols:
            rows = rows.withColumn(DAY_COLUMN, day_of(self.time_column))
        if self.order_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.order_by)
        rows.write.partitionBy(partition_cols).parquet(staging_path)
        self.files.publish(staging_path, target_path)
        self._drafted.update(folders := self._data_folders(target_path))
        if not folders:
            self.files.remove(target_path)
        return folders

    def _remove(self, folder: str) -> None:
        write_dir = folder.rpartition("/")[0] if _is_daily_partition(folder) else folder
        self.files.remove(
            write_dir if self._data_folders(write_dir) == [folder] else folder
        )
        _writes_by_table[self.path].pop(folder, None)

    def _data_folders(self, write_dir: str) -> list[str]:
        if not self.time_column:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self.files.names(write_dir)
            if _is_daily_partition(name)
        ]

    def _commit(
        self,
        added: Sequence[str],
        removed: Sequence[str] = (),
        load: Load | None = None,
        inserted: Sequence[str] = (),
        retracted: Sequence[str] = (),
    ) -> None:
        while True:
            current = self.manifests.latest()
            if load and self.has(load):
                return
            if not set(removed) <= set(current.folders):
                raise ConflictError(f"another job rewrote the same rows of {self.path}")
            next_manifest = Manifest(
                version=current.version + 1,
                columns=sorted({*current.columns, *self.schema.names}),
                folders=sorted(set(current.folders) - set(removed) | set(added)),
                inserted=list(inserted),
                retracted=list(retracted),
                loads=current.loads | ({load.source: load.number} if load else {}),
            )
            if self.manifests.publish(next_manifest):
                break
        owned_folders = self._drafted.intersection([*added, *inserted, *retracted])
        self._drafted -= owned_folders
        _writes_by_table[self.path].update(dict.fromkeys(owned_folders))
        if next_manifest.version % _UNPERSIST_INTERVAL == 0:
            self.release()
