"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

The corpus is added to a :class:`~tickloom.llm.suffix_index.SuffixIndex` in batches. Only the text
around candidate matches is then compared byte for byte to verify which windows are duplicates.
Duplicate windows are merged into spans, which are removed from the texts.
"""

from contextlib import closing
from functools import reduce
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lag,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from tickloom.llm.arrays import find_runs
from tickloom.llm.batches import get_bytes_and_offsets
from tickloom.llm.corpus import select_texts_by_id
from tickloom.llm.expressions import let, splice
from tickloom.llm.suffix_index import LOCATION_COLUMNS, SuffixIndex, sample_suffixes
from tickloom.operators.joins import join_summary
from tickloom.storage.scratch import materialize, scratch_folder, scratch_scope

MIN_BYTES = 400
BATCHES = 4
# Number of matches compared at a time. A skewed suffix with more is distributed across all tasks.
MATCHES_PER_TASK = 2**14

# A run of consecutive windows. A window is a duplicate if its runs have a positive total weight.
_RUN_SCHEMA = "doc_id long, first int, windows int, weight int"


def _find_matches(texts: DataFrame, length: int, batches: int) -> DataFrame:
    """Return distinct candidate duplicate locations; periodic ones have a null ``anchor``."""
    spark = texts.sparkSession
    folder = scratch_folder(spark, "matches")
    batch_id = pmod(xxhash64("doc_id"), lit(batches)).cast("int")
    with scratch_scope(spark), closing(SuffixIndex(spark)) as index:
        entries = materialize(
            sample_suffixes(texts.withColumn("batch", batch_id), length)
        )
        batch_matches = [
            index.add(entries.filter(col("batch") == i)) for i in range(batches)
        ]
        matches = reduce(DataFrame.union, batch_matches).distinct()
        periodic = entries.filter("suffix IS NULL").select("doc_id", "first", "windows")
        return materialize(
            matches.unionByName(periodic, allowMissingColumns=True), folder
        )


def _extract_match_bytes(
    texts: DataFrame, matches: DataFrame, length: int
) -> DataFrame:
    """Add the ``bytes`` covered by each match's windows."""

    def extract_slices(data: Column) -> Column:
        def with_bytes(location: Column) -> Column:
            match_bytes = substring(
                data, location["first"] + 1, location["windows"] + length - 1
            )
            return location.withField("bytes", match_bytes)

        return transform("places", with_bytes)

    fields = [name for name in matches.columns if name != "doc_id"]
    locations = matches.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("places")
    )
    joined = texts.join(locations.hint("shuffle_hash"), "doc_id")
    return joined.select(
        "doc_id", inline(let(col("text").cast("binary"), extract_slices))
    )


def _compute_ranks_and_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte string's sort rank and the longest common prefix (LCP) array by rank."""
    count, width = strings.shape
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{width}").ravel())
    mismatches = np.ones((count, width + 1), bool)
    mismatches[1:, :width] = strings[order[1:]] != strings[order[:-1]]
    return np.argsort(order), mismatches.argmax(axis=1)


def _find_duplicate_windows(matches: pa.Table, length: int) -> pa.Table:
    """Return the runs of windows that occur more than once in ``matches``.

    Identical windows have their selected suffix at the same offset, so two windows are equal if
    and only if they match far enough both forwards and backwards from that offset.
    """
    data, offsets = get_bytes_and_offsets(matches["bytes"])
    first, windows, lead = (
        matches[name].to_numpy() for name in ("first", "windows", "lead")
    )
    byte_windows = sliding_window_view(np.pad(data, length), length)
    left_rank, left_lcp = _compute_ranks_and_lcp(
        byte_windows[offsets[:-1] + lead, ::-1]
    )
    right_rank, right_lcp = _compute_ranks_and_lcp(
        byte_windows[offsets[:-1] + lead + length]
    )

    is_duplicate = np.zeros((len(lead), windows.max() + 1), bool)
    for suffix_offset in range(lead.max() + 1):
        rows = np.flatnonzero(
            (suffix_offset <= lead) & (suffix_offset > lead - windows)
        )
        right_ids = np.cumsum(right_lcp < length - suffix_offset)[right_rank[rows]]
        left_ids = np.cumsum(left_lcp < suffix_offset)[left_rank[rows]]
        _, group_ids, counts = np.unique(
            right_ids << 32 | left_ids, return_inverse=True, return_counts=True
        )
        rows = rows[counts[group_ids] > 1]
        is_duplicate[rows, lead[rows] - suffix_offset] = True

    starts, stops = find_runs(is_duplicate.ravel())
    rows, run_offsets = np.divmod(starts, is_duplicate.shape[1])
    return pa.table(
        {
            "doc_id": matches["doc_id"].take(rows),
            "first": (first[rows] + run_offsets).astype(np.int32),
            "windows": (stops - starts).astype(np.int32),
            "weight": np.ones(len(rows), np.int32),
        }
    )


def _find_unique_blocks(
    matches: DataFrame, blocks_expr: str, width: int, length: int
) -> DataFrame:
    """Return the blocks in each match's ``blocks_expr`` whose core is unique by SHA-256.

    Block n contains the windows that start n * ``width`` to (n + 1) * ``width`` - 1 bytes before
    their selected suffix, and its core is the substring they all cover. Identical windows have
    identical cores, so a unique block has no duplicate windows. Counting does not require one task
    to see every copy of a core, and the aggregation preserves a unique block's location.
    """
    core_expr = f"substring(bytes, last + 1, {length - width + 1:d})"
    blocks = (
        matches.selectExpr("*", f"explode({blocks_expr}) AS block")
        .selectExpr("*", f"lead - block * {width:d} AS last")
        .selectExpr("*", f"greatest(last - {width - 1:d}, 0) AS skipped")
    )
    core_counts = blocks.groupBy(
        expr(f"substring(unhex(sha2({core_expr}, 256)), 1, 16) AS digest")
    ).agg(
        expr("min(doc_id) AS doc_id"),
        expr("min(first) AS origin"),
        expr("min(block) AS block"),
        expr("min(first + skipped) AS first"),
        expr("min(least(last + 1, windows) - skipped) AS windows"),
        expr("sum(copies) AS copies"),
    )
    return core_counts.filter("copies = 1")


def _find_unique_windows(matches: DataFrame, length: int) -> DataFrame:
    """Return the runs of windows that occur exactly once in ``matches``.

    A block-level pass finds most of them. Only the remaining windows are counted individually.
    """
    location_aggs = (F.min("doc_id").alias("doc_id"), F.min("first").alias("first"))
    grouped = matches.groupBy("bytes", "windows", "lead")
    deduplicated = grouped.agg(*location_aggs, F.count("*").alias("copies"))
    width = isqrt(length)
    blocks_expr = (
        f"sequence(int((lead - windows + 1) div {width}), int(lead div {width}))"
    )
    unique_blocks = _find_unique_blocks(deduplicated, blocks_expr, width, length)

    match_keys = ("doc_id", col("origin").alias("first"), "copies")
    resolved = unique_blocks.groupBy(*match_keys).agg(
        collect_list("block").alias("settled")
    )
    unresolved_expr = f"""filter(
        sequence(lead - windows + 1, lead),
        back -> array_contains(settled, int(back div {width})) IS NOT TRUE
    )"""
    joined = deduplicated.join(
        resolved.hint("shuffle_hash"), ["doc_id", "first", "copies"], "left"
    )
    run_columns = ("doc_id", "first", "windows")
    return unique_blocks.select(*run_columns).union(
        _find_unique_blocks(joined, unresolved_expr, 1, length).select(*run_columns)
    )


def _with_weight(runs: DataFrame, weight: int) -> DataFrame:
    return runs.select("doc_id", "first", "windows", lit(weight).alias("weight"))


def _verify_matches(
    texts: DataFrame, candidates: DataFrame, length: int, task_matches: int
) -> DataFrame:
    """Return weighted runs that identify the duplicate windows among ``candidates``."""
    weighted_runs = _with_weight(candidates.filter("anchor IS NULL"), 1)
    matches = candidates.filter("anchor IS NOT NULL")
    n_groups = max(1, ceil(matches.count() / task_matches))
    skewed_keys = materialize(
        matches.groupBy("anchor").count().filter(col("count") > task_matches)
    )
    if not skewed_keys.isEmpty():
        flagged = join_summary(matches, skewed_keys, ["anchor"], "left")
        matches = flagged.filter("count IS NULL").drop("count")
        skewed_matches = flagged.filter("count IS NOT NULL").select(*LOCATION_COLUMNS)
        unique_runs = _find_unique_windows(
            _extract_match_bytes(texts, skewed_matches, length), length
        )
        weighted_runs = weighted_runs.union(_with_weight(skewed_matches, 1)).union(
            _with_weight(unique_runs, -1)
        )
    grouped = matches.withColumn("anchor", pmod("anchor", lit(n_groups)).cast("int"))
    n_partitions = min(
        n_groups, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = _extract_match_bytes(texts, grouped, length).repartitionById(
        n_partitions, col("anchor")
    )
    verified_runs = partitioned.groupBy("anchor").applyInArrow(
        lambda rows: _find_duplicate_windows(rows, length), _RUN_SCHEMA
    )
    return weighted_runs.union(verified_runs)


def _merge_repeated_spans(weighted_runs: DataFrame, length: int) -> DataFrame:
    """Merge each document's duplicate windows into maximal byte ``spans``."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    boundaries_expr = (
        "stack(2, first, weight, first + windows, -weight) AS (start, change)"
    )
    intervals = (
        weighted_runs.repartition("doc_id")
        .selectExpr("doc_id", boundaries_expr)
        .withColumn("level", F.sum("change").over(window_spec))
        .withColumn("end", F.lead("start").over(window_spec) + length - 1)
        .filter("level > 0")
    )
    starts_new_span = col("start") > lag("end", default=-1).over(window_spec)
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    return (
        intervals.withColumn("number", count_if(starts_new_span).over(window_spec))
        .groupBy("doc_id", "number")
        .agg(span.alias("span"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    batches: int = BATCHES,
    task_matches: int = MATCHES_PER_TASK,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, even if they overlap or share a document. Duplicates are detected
    on the original input and never span documents. ``batches`` and ``task_matches`` do not affect
    the result. Rows are deduplicated with :func:`~tickloom.llm.corpus.deduplicate_by_key`. Null
    text is treated as empty, other columns are ignored, and empty input returns no rows.

    Returns:
        One row per ``doc_id`` with ``n_bytes``, the sorted removed ``spans`` (``start`` and
        exclusive ``end``), and the ``kept`` bytes. A span may split a multi-byte character.
    """
    texts = select_texts_by_id(documents)
    candidates = _find_matches(texts, min_bytes, batches)
    spans = _merge_repeated_spans(
        _verify_matches(texts, candidates, min_bytes, task_matches), min_bytes
    )
    # Keep all joins against the texts in one plan so that they reuse a single shuffle.
    joined = texts.join(spans.hint("shuffle_hash"), "doc_id", "left")
    deletions = transform("spans", lambda span: span.withField("insert", lit("")))
    return joined.withColumn("spans", coalesce("spans", array())).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        splice(col("text"), deletions).alias("kept"),
    )
