"""SimHash near-duplicate detection using a grid join on per-segment popcounts.

Each fingerprint is split into segments and mapped to a point whose coordinates are their popcounts.
Flipping one bit moves that point by one step, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. Each point probes the grid cells
within half the maximum distance. Points that share a cell are candidate pairs and are verified
exactly; no other pair can be within the threshold.

Fingerprints are deduplicated before the join, and large cells are split into tiles to limit skew.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    xxhash64,
)

from tickloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
)
from tickloom.llm.batches import get_bytes_and_offsets, slice_batches, split_words
from tickloom.llm.components import connected_components
from tickloom.llm.corpus import (
    select_texts_by_id,
    deduplicate_by_key,
    text_or_empty,
    exclude_doc_ids,
)
from tickloom.operators.joins import join_summary
from tickloom.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Unrelated fingerprints share a point with probability 2**-45 at this width, or 2**-30 at 4 bits.
SEGMENT_BITS = 2
TILE_ROWS = 512

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the number of shingles per text."""
    words, rows = split_words(texts)
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    n_words = np.bincount(rows, minlength=len(texts))
    widths = np.clip(n_words, 1, width)
    n_shingles = n_words - widths + 1
    first_word = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    stops = offsets[first_word + np.repeat(widths, n_shingles)] - 1
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, offsets[first_word].tolist(), stops.tolist()),
    )
    return (
        np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"),
        n_shingles,
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        hashes, n_shingles = _shingle_hashes(batch["text"], width)
        bin_offsets = 256 * lengths_to_sequence_ids(n_shingles)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(batch)).reshape(-1, 256)
            @ _BYTE_TO_BITS.astype(float)
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": bits.view("<i8").ravel()}
        )


def _segment_popcounts(segment_bits: int) -> Column:
    """Pack each fingerprint segment's popcount into a long, at that segment's bit offset."""
    point = lit(0).cast("long")
    for offset in range(0, 64, segment_bits):
        segment = shiftright("fingerprint", offset).bitwiseAND(2**segment_bits - 1)
        point = point.bitwiseOR(shiftleft(bit_count(segment).cast("long"), offset))
    return point


def _expand_to_adjacent_cells(probes: DataFrame, segment_bits: int) -> DataFrame:
    """Expand each probe to its own cell and every adjacent cell."""
    moves = [
        (0, 0),
        *((offset, step) for offset in range(0, 64, segment_bits) for step in (-1, 1)),
    ]
    moves_expr = ", ".join(
        f"struct({offset} AS at, {step} AS step)" for offset, step in moves
    )
    return (
        probes.selectExpr("*", f"inline(array({moves_expr}))")
        .selectExpr("*", f"shiftright(cell, at) & {2**segment_bits - 1} AS bits")
        .filter(f"bits + step BETWEEN 0 AND {segment_bits}")
        .selectExpr(
            "node", "fingerprint", "cell ^ shiftleft(bits ^ (bits + step), at) AS cell"
        )
    )


def find_similar_pairs(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return all pairs with ``node < other`` and a Hamming distance of at most ``max_distance``.

    ``nodes`` has ``node`` and ``fingerprint`` columns. A pair appears once per shared cell. Neither
    ``segment_bits`` (2, 4, 8 or 16) nor ``tile_rows`` affects which pairs are found.
    """
    probes = materialize(nodes.withColumn("cell", _segment_popcounts(segment_bits)))
    for hop in range((max_distance + 1) // 2):
        probes = (
            _expand_to_adjacent_cells(probes, segment_bits).distinct()
            if hop
            else _expand_to_adjacent_cells(probes, segment_bits)
        )
    cell_size = count("*").over(Window.partitionBy("cell"))
    probes = materialize(probes.withColumn("crowd", cell_size).filter("crowd > 1"))

    n_tiles = ceil(col("crowd") / tile_rows)
    tile_id = pmod(xxhash64("node"), n_tiles)
    all_tile_ids = explode(sequence(lit(0), n_tiles - 1))
    left = probes.select(
        "cell",
        "node",
        "fingerprint",
        tile_id.alias("row"),
        all_tile_ids.alias("column"),
    )
    right = left.toDF("cell", "other", "other_fingerprint", "column", "row")
    return (
        left.join(right, ["cell", "row", "column"])
        .filter(
            f"node < other AND bit_count(fingerprint ^ other_fingerprint) <= {max_distance:d}"
        )
        .select("node", "other")
    )


def _cluster_documents(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    kernel = partial(_compute_fingerprints, width=shingle_words)
    fingerprints = materialize(
        texts.mapInArrow(kernel, "doc_id long, fingerprint long")
    )
    node_aggs = (F.min("doc_id").alias("node"), count("*").alias("copies"))
    nodes = materialize(fingerprints.groupBy("fingerprint").agg(*node_aggs))
    components = connected_components(
        find_similar_pairs(nodes.drop("copies"), max_distance)
    )
    clusters = (
        nodes.join(components, "node", "left")
        .filter("copies > 1 OR component_id IS NOT NULL")
        .selectExpr(
            "fingerprint", "copies", "coalesce(component_id, node) AS component_id"
        )
    )
    return join_summary(
        fingerprints, clusters, ["fingerprint"], "left", counted_by="copies"
    ).selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit ``fingerprint`` and its group's ``component_id``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is
    set in more than half of the shingle hashes, so ties give 0. Text with too few words forms one
    shingle, and null or blank text has fingerprint 0. Fingerprints within Hamming distance
    ``max_distance`` are linked, and each connected component is labelled with its smallest id.

    Rows are deduplicated with :func:`~tickloom.llm.corpus.deduplicate_by_key`, other columns are
    ignored, and empty input returns no rows.
    """
    return _cluster_documents(
        select_texts_by_id(documents), shingle_words, max_distance
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`, unchanged."""
    documents = deduplicate_by_key(documents)
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    duplicates = _cluster_documents(texts, shingle_words, max_distance).filter(
        "doc_id != component_id"
    )
    return exclude_doc_ids(documents, duplicates)
