"""Helpers for passing Arrow batches between Spark and NumPy in slices of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tickloom.llm.corpus import text_or_empty

T = TypeVar("T")

# Target bytes of text that a task processes at a time. A longer document is processed whole.
SLICE_BYTES = 2**20


def broadcast_model(model: T) -> Callable[[], T]:
    """Broadcast a model of bounded size and return a getter for the worker's cached copy."""
    # A plain broadcast would need the model's class to be installed on the executors.
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(model)}
    )

    def get_model() -> T:
        if "model" not in broadcast.value:
            broadcast.value["model"] = pickle.loads(broadcast.value.pop("pickled"))
        return broadcast.value["model"]

    return get_model


def _row_ranges(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    start_rows = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*start_rows.tolist(), len(texts)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into row slices that each hold about ``slice_bytes`` of non-null ``text``."""
    for batch in batches:
        for row_range in _row_ranges(batch["text"], slice_bytes):
            yield batch[row_range]
            pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``kernel`` to slices of ``text`` in an Arrow UDF, treating nulls as empty strings.

    The kernel is broadcast, so it may be a method of a fitted model.
    """
    get_kernel = broadcast_model(kernel)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_kernel = get_kernel()
        for texts in batches:
            for row_range in _row_ranges(texts, SLICE_BYTES):
                yield local_kernel(texts[row_range])

    return arrow_udf(apply, return_type)(make_valid_utf8(text_or_empty(text)))


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the words with their row indices."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_non_empty = pc.not_equal(tokens.flatten(), "")
    row_indices = pc.list_parent_indices(tokens).filter(is_non_empty)
    return tokens.flatten().filter(is_non_empty), row_indices.to_numpy()
