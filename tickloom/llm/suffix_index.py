"""An incremental index of sparse suffix arrays with LSM-style level compaction.

A full suffix array is five times the size of its text. This index stores only each window's
minimizer (the suffix with the smallest hash), about one suffix in 180. Identical windows select the
same suffix, so a duplicate appears as two adjacent entries that share their first ``depth`` bytes.

Each batch is sorted into its own array and merge-joined against the existing levels. Levels with
the same batch count are merged, so both the number of levels and the number of rewrites per entry
are logarithmic. All levels use the same bucketing, so neither joins nor merges need a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, octet_length, xxhash64

from tickloom.llm.arrays import lengths_to_offsets, find_runs, sliding_reduce
from tickloom.llm.batches import make_binary_array, get_bytes_and_offsets, slice_batches
from tickloom.storage.filesystem import FileSystem
from tickloom.storage.scratch import materialize, scratch_folder

# Number of leading bytes of each suffix that are stored and used as the sort key.
DEPTH = 48

# An entry represents `windows` consecutive windows. The first starts at byte offset `first` in
# its document, and the selected suffix starts `lead` bytes after that.
LOCATION_COLUMNS = ("doc_id", "first", "windows", "lead")
_ENTRY_SCHEMA = "doc_id long, first int, windows int, lead int, batch int, suffix binary, copies int"

_BLOCK_SIZE = 2**16
_MAX_BUCKETS = 100_000


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two 32-bit hashes using odd multipliers with well-distributed bits."""
    return ((left ^ (left >> 15)) * np.uint32(0x85EBCA6B) + right) * np.uint32(
        0x9E3779B1
    )


def _select_minimizers(
    data: np.ndarray, length: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer changes, and each new minimizer's offset."""
    window_starts = [np.empty(0, int)]
    minimizers = [np.empty(0, int)]
    for base in range(0, len(data) - length + 1, _BLOCK_SIZE):
        hashes = sliding_reduce(
            data[base : base + _BLOCK_SIZE + length - 1].astype(np.uint32),
            depth,
            _combine_hashes,
        )
        sort_keys = hashes.astype(np.uint64) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = sliding_reduce(sort_keys, length - depth + 1, np.minimum)
        change_points = np.flatnonzero(
            np.concatenate([[True], min_keys[1:] != min_keys[:-1]])
        )
        window_starts.append(base + change_points)
        minimizers.append(base + min_keys[change_points].astype(np.uint32).astype(int))
    window_starts = np.concatenate(window_starts)
    minimizers = np.concatenate(minimizers)
    changed = np.diff(minimizers, prepend=-1) != 0
    return window_starts[changed], minimizers[changed]


def _is_repeat_of_previous(
    data: np.ndarray, first: np.ndarray, windows: np.ndarray, length: int
) -> np.ndarray:
    """Check whether each entry's windows are byte-identical to those of the previous entry."""
    is_repeat = np.zeros(len(first), bool)
    is_repeat[1:] = (windows[1:] == windows[:-1]) & (
        first[1:] == first[:-1] + windows[1:]
    )
    for start, stop in zip(*find_runs(is_repeat)):
        period = windows[start]
        text = data[first[start - 1] : first[stop - 1] + period + length - 1]
        mismatch_cumsum = lengths_to_offsets(text[period:] != text[:-period])
        offsets = period * np.arange(stop - start)
        is_repeat[start:stop] = (
            mismatch_cumsum[offsets] == mismatch_cumsum[offsets + period + length - 1]
        )
    return is_repeat


def _entries(texts: pa.RecordBatch, length: int, depth: int) -> pa.RecordBatch:
    """Build index entries for a slice of texts, collapsing each run of repeats into one entry."""
    data, offsets = get_bytes_and_offsets(texts["text"])
    change_points, minimizers = _select_minimizers(data, length, depth)
    stops = offsets[1:] - length + 1
    boundaries = np.unique(np.concatenate([change_points, offsets[:-1], stops]))
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < stops[row]
    row = row[in_bounds]
    first = boundaries[:-1][in_bounds]
    windows = np.diff(boundaries)[in_bounds]
    suffix_starts = minimizers[np.searchsorted(change_points, first, "right") - 1]

    is_repeat = _is_repeat_of_previous(data, first, windows, length)
    starts, ends = find_runs(is_repeat)
    non_repeats = np.flatnonzero(~is_repeat)
    prefixes = sliding_window_view(data, depth)[suffix_starts[non_repeats]]
    prefixes = make_binary_array(prefixes, depth * np.arange(len(non_repeats) + 1))
    output_indices = np.concatenate([non_repeats, starts - 1])
    window_counts = np.concatenate(
        [windows[non_repeats], windows[starts] * (ends - starts + 1)]
    )
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"].take(row[output_indices]),
            "first": (first - offsets[row])[output_indices].astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "lead": (suffix_starts - first)[output_indices].astype(np.int32),
            "batch": texts["batch"].take(row[output_indices]),
            "suffix": pa.concat_arrays([prefixes, pa.nulls(len(starts), pa.binary())]),
        }
    )


def _sample_batches(
    batches: Iterator[pa.RecordBatch], length: int, depth: int
) -> Iterator[pa.RecordBatch]:
    for texts in batches:
        entries = pa.concat_batches(
            [_entries(part, length, depth) for part in slice_batches([texts])]
        )
        suffix_ids = entries["suffix"].dictionary_encode("encode").indices.to_numpy()
        dedup_keys = entries["batch"].to_numpy().astype(int) << 32 | suffix_ids
        _, first_indices, counts = np.unique(
            dedup_keys, return_index=True, return_counts=True
        )
        copies = np.zeros(len(entries), np.int32)
        copies[first_indices] = counts
        yield entries.append_column("copies", pa.array(copies))


def sample_suffixes(texts: DataFrame, length: int, depth: int = DEPTH) -> DataFrame:
    """Return index entries covering every window of ``length`` bytes in ``doc_id, text, batch``.

    Identical suffixes of a batch that a task processes together are combined map-side: the first
    holds the total in ``copies`` and the rest hold 0, so only one is shuffled. A periodic region,
    such as a repeated word, duplicates its own windows. It produces one entry with a null
    ``suffix`` and one for its first period.
    """
    kernel = partial(_sample_batches, length=length, depth=min(depth, length))
    eligible_texts = texts.select("doc_id", "text", "batch").filter(
        octet_length("text") >= length
    )
    return eligible_texts.mapInArrow(kernel, _ENTRY_SCHEMA)


@dataclass(frozen=True)
class _IndexLevel:
    table: str
    folder: str
    batches: int


class SuffixIndex:
    """A per-run index whose levels are bucketed tables in scratch space. Close it to drop them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._buckets = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS
        )
        self._levels: list[_IndexLevel] = []

    @property
    def level_sizes(self) -> list[int]:
        """Number of batches in each level, oldest first."""
        return [level.batches for level in self._levels]

    def add(self, entries: DataFrame) -> DataFrame:
        """Index a batch of :func:`sample_suffixes` entries and return the resulting matches.

        A match is a new or previously indexed location whose suffix shares its leading bytes with
        another entry in the batch. ``anchor`` is a hash of those bytes. Locations may repeat.
        """
        self._merge_equal_levels()
        entries = entries.filter("suffix IS NOT NULL")
        existing_levels = [self._spark.table(level.table) for level in self._levels]
        new_level = self._store(entries.filter("copies > 0"), batches=1)
        suffix_count = count("*").over(Window.partitionBy("suffix"))
        matches = [
            entries.filter("copies != 1"),
            new_level.withColumn("n", suffix_count).filter("n > 1"),
        ]
        for level in existing_levels:
            matches.append(new_level.join(level.hint("merge"), "suffix", "left_semi"))
            matches.append(level.join(new_level.hint("merge"), "suffix", "left_semi"))
        locations = (
            df.select(*LOCATION_COLUMNS, xxhash64("suffix").alias("anchor"))
            for df in matches
        )
        return materialize(reduce(DataFrame.union, locations))

    def close(self) -> None:
        """Drop all levels."""
        while self._levels:
            self._drop(self._levels[-1])

    def _merge_equal_levels(self) -> None:
        """Compact equal-sized levels. Deferred until the next batch, since only scans benefit."""
        while (
            len(self._levels) > 1
            and self._levels[-1].batches == self._levels[-2].batches
        ):
            left, right = self._levels[-2:]
            merged = self._spark.table(left.table).union(self._spark.table(right.table))
            self._store(merged, left.batches + right.batches)
            self._drop(left)
            self._drop(right)

    def _store(self, entries: DataFrame, batches: int) -> DataFrame:
        level = _IndexLevel(
            f"suffixes_{uuid4().hex}", scratch_folder(self._spark, "level"), batches
        )
        writer = (
            entries.select("suffix", *LOCATION_COLUMNS)
            .repartition(self._buckets, "suffix")
            .write
        )
        writer.bucketBy(self._buckets, "suffix").sortBy("suffix").saveAsTable(
            level.table, "parquet", path=level.folder
        )
        self._levels.append(level)
        return self._spark.table(level.table)

    def _drop(self, level: _IndexLevel) -> None:
        self._levels.remove(level)
        self._spark.sql(f"DROP TABLE {level.table}")
        FileSystem(self._spark, level.folder).remove(level.folder)
