"""Parallel replay of an alert that triggers on a relative move and resets its anchor to that value.

Each move depends on the previous one, but a series can still be processed in chunks. Whatever a
chunk's incoming anchor is, its first move occurs at a *record*: a new running maximum or minimum
within the chunk. Later moves depend only on that record. The algorithm has three steps:

1. For each record in each chunk, compute the chain of moves that would follow it.
2. Link each possible exit anchor of a chunk to the record at which it next triggers, then use
   pointer-doubling joins over these links to find each chunk's actual first move.
3. For each chunk, emit the chain that starts at that record.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    first,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import BooleanType

from tickloom.operators.joins import join_summary
from tickloom.operators.layout import partition_by_range, estimate_scan_tasks
from tickloom.schemas import DOUBLE, LONG, schema_of
from tickloom.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 1_000_000
# The search for the next move uses per-page min/max values to skip whole pages.
_PAGE_SIZE = 1024


@dataclass(frozen=True)
class _MoveDetector:
    """Executor-side functions, configured with the key and value columns and threshold factors."""

    key: str
    value: str
    up: float
    down: float
    chunk_rows: int

    def find_candidates(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Step 1: split a sorted partition into chunks and keep the rows that could be moves."""
        for table in _rebatch(batches, self.chunk_rows):
            run_ends = pc.run_end_encode(
                table[self.key].combine_chunks()
            ).run_ends.to_pylist()
            for start, end in zip([0, *run_ends], run_ends):
                yield from self._chunk_candidates(
                    table.slice(start, end - start)
                ).to_batches()

    def _chunk_candidates(self, chunk: pa.Table) -> pa.Table:
        values = chunk[self.value].to_numpy()
        record_indices = self._records(values)
        next_move_by_row = self._chains(values, record_indices)
        row_indices = sorted(next_move_by_row)
        candidate_idx_by_row = {row_idx: i for i, row_idx in enumerate(row_indices)}
        successors = [
            candidate_idx_by_row.get(next_move_by_row[row_idx])
            for row_idx in row_indices
        ]
        exit_anchors = values[row_indices]
        move_counts = np.ones(len(row_indices), np.int64)
        for i, successor in reversed(list(enumerate(successors))):
            if successor is not None:
                exit_anchors[i], move_counts[i] = (
                    exit_anchors[successor],
                    move_counts[successor] + 1,
                )
        new_columns = {
            "_chunk": pa.repeat(chunk["_position"][0], len(row_indices)),
            "_is_record": np.isin(row_indices, record_indices),
            "_successor": pa.array(successors, pa.int64()),
            "_exit": exit_anchors,
            "_moves": move_counts,
            "_low": np.full(len(row_indices), values.min()),
            "_high": np.full(len(row_indices), values.max()),
        }
        return pa.table(
            {
                **dict(zip(chunk.column_names, chunk.take(row_indices).columns)),
                **new_columns,
            }
        )

    def _records(self, values: np.ndarray) -> list[int]:
        """Return indices of possible first moves, stopping once the values span both thresholds."""
        running_max = np.maximum.accumulate(values)[:-1]
        running_min = np.minimum.accumulate(values)[:-1]
        within_thresholds = running_max * self.down <= running_min * self.up * (
            1 + 1e-9
        )
        is_record = (
            (values[1:] > running_max) | (values[1:] < running_min)
        ) & within_thresholds
        return [0, *(np.flatnonzero(is_record) + 1).tolist()]

    def _chains(
        self, values: np.ndarray, record_indices: list[int]
    ) -> dict[int, int | None]:
        """Map each row index reachable from a record to the index of its next move, or None."""
        page_starts = np.arange(0, len(values), _PAGE_SIZE)
        page_highs = np.maximum.reduceat(values, page_starts)
        page_lows = np.minimum.reduceat(values, page_starts)
        has_next_move = np.maximum.accumulate(values[::-1])[::-1] >= values * self.up
        has_next_move |= np.minimum.accumulate(values[::-1])[::-1] <= values * self.down

        def find_next_move(row_idx: int) -> int:
            upper = values[row_idx] * self.up
            lower = values[row_idx] * self.down

            def find_first_crossing(
                highs: np.ndarray, lows: np.ndarray, start: int, end: int
            ) -> int | None:
                crossings = np.flatnonzero(
                    (highs[start:end] >= upper) | (lows[start:end] <= lower)
                )
                return start + int(crossings[0]) if len(crossings) else None

            next_page = row_idx // _PAGE_SIZE + 1
            same_page_idx = find_first_crossing(
                values, values, row_idx + 1, next_page * _PAGE_SIZE
            )
            if same_page_idx is not None:
                return same_page_idx
            page = find_first_crossing(
                page_highs, page_lows, next_page, len(page_starts)
            )
            return find_first_crossing(
                values, values, page * _PAGE_SIZE, (page + 1) * _PAGE_SIZE
            )

        next_move_by_row = {}
        for row_idx in record_indices:
            while row_idx is not None and row_idx not in next_move_by_row:
                next_move_by_row[row_idx] = (
                    find_next_move(row_idx) if has_next_move[row_idx] else None
                )
                row_idx = next_move_by_row[row_idx]
        return next_move_by_row

    def _first_firing(
        self, lows: np.ndarray, highs: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first range with a move per anchor, or ``len(lows)`` if none."""
        first_drop_idx = np.searchsorted(
            -np.minimum.accumulate(lows), -anchors * self.down
        )
        return np.minimum(
            first_drop_idx,
            np.searchsorted(np.maximum.accumulate(highs), anchors * self.up),
        )

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Step 2: group a chunk's exit anchors by the chunk in which they next trigger."""
        for batch in batches:
            for source_chunk, anchors, spans in zip(
                batch["after"], batch["anchors"], batch["spans"]
            ):
                chunk_ids, lows, highs = map(np.asarray, spans.values.flatten())
                is_later = chunk_ids > source_chunk.as_py()
                anchors = np.asarray(anchors.values)
                trigger_idx = self._first_firing(
                    lows[is_later], highs[is_later], anchors
                )
                is_triggered = trigger_idx < is_later.sum()
                target_idx, counts = np.unique(
                    trigger_idx[is_triggered], return_counts=True
                )
                anchor_groups = pa.ListArray.from_arrays(
                    [0, *counts.cumsum()], anchors[np.argsort(trigger_idx)]
                )
                source_chunks = pa.repeat(source_chunk, len(target_idx))
                yield pa.record_batch(
                    {
                        "after": source_chunks,
                        "_chunk": chunk_ids[is_later][target_idx],
                        "anchors": anchor_groups,
                    }
                )

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Step 2: find the record in the target chunk at which each routed anchor triggers."""
        for batch in batches:
            columns = batch.select(["after", "anchors", "_chunk", "records"]).columns
            for source_chunk, anchors, target_chunk, records in zip(*columns):
                positions, values, exit_anchors, move_counts = map(
                    np.asarray, records.values.flatten()
                )
                trigger_idx = self._first_firing(
                    values, values, np.asarray(anchors.values)
                )
                yield pa.record_batch(
                    {
                        "after": pa.repeat(source_chunk, len(trigger_idx)),
                        "anchor": anchors.values,
                        "_chunk": pa.repeat(target_chunk, len(trigger_idx)),
                        "exit": exit_anchors[trigger_idx],
                        "moves": move_counts[trigger_idx],
                        "start": positions[trigger_idx],
                    }
                )

    def read_chain(self, candidates: pa.Table, entries: pa.Table) -> pa.Table:
        """Step 3: follow a chunk's chain of moves from its entry point, if it has one."""
        chain, anchors, move_numbers = [], [], []
        for entry in entries.to_pylist():
            successors = candidates["_successor"].to_pylist()
            sort_order = np.argsort(candidates["_position"].to_numpy())
            candidate_idx = np.searchsorted(
                candidates["_position"].to_numpy()[sort_order], entry["start"]
            )
            while candidate_idx is not None:
                chain.append(sort_order[candidate_idx])
                candidate_idx = successors[chain[-1]]
            anchors = [entry["anchor"], *candidates[self.value].to_numpy()[chain[:-1]]]
            move_numbers = range(
                entry["earlier"] + 1, entry["earlier"] + len(chain) + 1
            )
        return (
            candidates.take(pa.array(chain, pa.int64()))
            .append_column("move_no", pa.array(move_numbers, pa.int64()))
            .append_column("anchor", pa.array(anchors, pa.float64()))
        )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``size`` rows; the last may be smaller."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        while len(table) >= size:
            yield table.slice(0, size)
            table = table.slice(size)
        pending_batches = table.to_batches() if len(table) else []
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _possible_entries(candidates: DataFrame, alert: _MoveDetector) -> DataFrame:
    """Collect each chunk's sorted ``records`` that could trigger, with its key's first value.

    The anchor is a value from an earlier chunk, so the range of those chunks prunes most records.
    Chunks with no remaining records are omitted.
    """
    chunk_window = Window.partitionBy(alert.key).orderBy("_chunk")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    thresholds_df = candidates.filter("_position = _chunk").select(
        "_chunk",
        first(alert.value).over(chunk_window).alias("opening"),
        (
            alert.down * coalesce(F.max("_high").over(preceding_window), alert.value)
        ).alias("bottom"),
        (alert.up * coalesce(F.min("_low").over(preceding_window), alert.value)).alias(
            "top"
        ),
    )
    value = col(alert.value)
    record = struct("_position", alert.value, "_exit", "_moves")
    return (
        candidates.filter("_is_record")
        .join(thresholds_df, "_chunk")
        .filter((value <= col("bottom")) | (value >= col("top")))
        .groupBy("_chunk", alert.key, "opening")
        .agg(sort_array(collect_list(record)).alias("records"))
    )


def _entries(chunks_df: DataFrame, alert: _MoveDetector) -> DataFrame:
    """Find the entry point of each chunk that triggers the alert.

    The result has the first move's ``start`` and ``anchor``, and the number of ``earlier`` moves.
    Only three numbers per chunk are grouped by key. Records are joined by chunk, and links by
    their endpoints.
    """
    values = col("records")[alert.value]
    span = struct(
        "_chunk", array_min(values).alias("low"), array_max(values).alias("high")
    )
    series_df = chunks_df.groupBy(alert.key, "opening").agg(
        sort_array(collect_list(span))
    )
    series_df = materialize(series_df.toDF("series", "anchor", "spans"))
    # Each series starts from its own sentinel chunk id, which precedes all real chunks.
    starts_df = series_df.selectExpr(
        "series", "-1 - spans[0]._chunk after", "double(anchor) anchor"
    )
    exits_df = chunks_df.select(alert.key, "_chunk", array_distinct("records._exit"))
    anchors_df = starts_df.select(
        "series", "after", array("anchor").alias("anchors")
    ).union(exits_df)
    routed_df = join_summary(
        anchors_df, series_df.drop("anchor"), ["series"]
    ).mapInArrow(alert.route, "after long, _chunk long, anchors array<double>")
    links_df = join_summary(
        routed_df, chunks_df.select("_chunk", "records"), ["_chunk"]
    ).mapInArrow(
        alert.link,
        "after long, anchor double, _chunk long, exit double, moves long, start long",
    )
    links_df = materialize(links_df)
    state_cols = ["after", "anchor"]

    reached_df = starts_df.selectExpr(*state_cols, "0L AS earlier")
    jumps_df = links_df.drop("start")
    max_chunks = series_df.agg(F.max(F.size("spans"))).first()[0] or 1
    for iteration in range((max_chunks - 1).bit_length()):
        if iteration:
            next_hop_df = jumps_df.toDF(
                "_chunk", "exit", "last_chunk", "last_exit", "more"
            )
            two_hop_df = join_summary(jumps_df, next_hop_df, ["_chunk", "exit"])
            two_hop_df = two_hop_df.selectExpr(
                *state_cols, "last_chunk", "last_exit", "moves + more"
            )
            jumps_df = materialize(two_hop_df.toDF(*jumps_df.columns))
        new_states_df = jumps_df.join(reached_df, state_cols).selectExpr(
            "_chunk", "exit", "earlier + moves"
        )
        reached_df = materialize(reached_df.union(new_states_df))
    return links_df.join(reached_df, state_cols).select(
        "_chunk", "start", "anchor", "earlier"
    )


def threshold_moves(
    rows: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value: str,
    up_factor: float,
    down_factor: float,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return rows with ``value`` at least ``up_factor`` or at most ``down_factor`` times the anchor.

    A key's first value is its initial anchor, and each move resets the anchor to its own value.
    The result adds ``move_no``, starting at 1 per key, and the ``anchor`` before the move. Keys
    must not be null and values must be positive.
    """
    if not 0 < down_factor < 1 < up_factor:
        raise ValueError("the factors must satisfy 0 < down < 1 < up")
    alert = _MoveDetector(key, value, up_factor, down_factor, chunk_rows)
    indexed_df = (
        partition_by_range(rows, [key, *order_cols], estimate_scan_tasks(rows))
        .sortWithinPartitions(key, *order_cols)
        .withColumn("_position", monotonically_increasing_id())
    )
    candidate_schema = schema_of(
        indexed_df.schema,
        _chunk=LONG,
        _is_record=BooleanType(),
        _successor=LONG,
        _exit=DOUBLE,
        _moves=LONG,
        _low=DOUBLE,
        _high=DOUBLE,
    )
    candidates_df = materialize(
        indexed_df.mapInArrow(alert.find_candidates, candidate_schema)
    )
    entries_df = _entries(materialize(_possible_entries(candidates_df, alert)), alert)
    return (
        candidates_df.groupBy("_chunk")
        .cogroup(entries_df.groupBy("_chunk"))
        .applyInArrow(
            lambda chunk, entry: alert.read_chain(chunk, entry),
            schema_of(candidates_df.schema, move_no=LONG, anchor=DOUBLE),
        )
        .select(*rows.columns, "move_no", "anchor")
    )
