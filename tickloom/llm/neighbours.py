"""Approximate nearest neighbour search with a hierarchical k-means tree.

Every row is assigned to a leaf of a :class:`~tickloom.llm.vector_index.VectorIndex`. A query
traverses each subtree in best-bin-first order: it descends to the nearest leaf and pushes the
unexplored branches onto a priority queue, from which later descents start.

A leaf's *probe rank* (the ``turn`` column) is its position in that order times the probe rank of
its subtree's parent leaf, so closer subtrees get more probes. A query visits all leaves up to a
maximum probe rank. That limit is raised until a sample of the queries reaches the target recall.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil
from operator import indexOf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    forall,
    row_number,
    size,
)

from tickloom.llm.batches import broadcast_model
from tickloom.llm.corpus import sample_lowest_draws, deduplicate_by_key, uniform
from tickloom.llm.vector_index import (
    Subtree,
    TreeConfig,
    VectorIndex,
    to_matrix,
    apply_to_block_pairs,
)
from tickloom.storage.scratch import materialize

TARGET_RECALL = 0.96
BRANCHING = 8
LEAF_ROWS = 128
# Each subtree is fitted on at most this many vector components: 65,536 rows of 64 dimensions.
SAMPLE_VALUES = 2**22
CALIBRATION_QUERIES = 256
BLOCK_ROWS = 2048

_PROBE_BATCH_SIZE = 64
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def _find_k_nearest(
    queries: pa.RecordBatch,
    rows: pa.RecordBatch,
    k: int,
    candidate_mask: np.ndarray | bool,
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest neighbours among the ``rows`` in ``candidate_mask``.

    A matrix product selects candidates, allowing for rounding error; exact distances rerank them.
    """
    query_matrix = to_matrix(queries["embedding"])
    row_matrix = to_matrix(rows["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    squared_norms = (query_matrix**2).sum(axis=1)[:, None] + (row_matrix**2).sum(axis=1)
    squared_distances = squared_norms - 2 * query_matrix @ row_matrix.T
    squared_distances[~(candidate_mask & (query_ids[:, None] != row_ids))] = np.inf
    results = []
    for i, estimates in enumerate(squared_distances):
        tolerance = 1e-12 * squared_norms[i]
        kth = min(k, len(estimates)) - 1
        threshold = np.partition(estimates + tolerance, kth)[kth]
        candidates = np.flatnonzero(
            (estimates - tolerance <= threshold) & np.isfinite(estimates)
        )
        distances = np.sqrt(
            ((row_matrix[candidates] - query_matrix[i]) ** 2).sum(axis=1)
        )
        top_k = np.lexsort((row_ids[candidates], distances))[:k]
        results.append(
            (np.full(len(top_k), query_ids[i]), candidates[top_k], distances[top_k])
        )
    query_id, row, score = map(np.concatenate, zip(*results))
    return pa.record_batch(
        {"query_id": query_id, "vec_id": row_ids[row], "score": score}
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _usable(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors.filter(is_finite & exists("embedding", lambda value: value != 0))
    valid_df = valid_df.select(col("vec_id").cast("long"), "embedding")
    return deduplicate_by_key(valid_df, "vec_id", "embedding")


def _find_exact_neighbours(
    vectors: DataFrame, query_sample: DataFrame, k: int
) -> DataFrame:
    """Find the exact neighbours of a small query sample with a blockwise brute-force scan."""
    get_queries = broadcast_model(
        pa.concat_batches(query_sample.toArrow().to_batches())
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), BLOCK_ROWS):
                yield _find_k_nearest(
                    get_queries(), batch.slice(offset, BLOCK_ROWS), k, True
                )

    return _rank_top_k(vectors.mapInArrow(scan, _NEIGHBOUR_SCHEMA), k)


def _trace_probe_ranks(
    part: Subtree, pairs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Route each neighbour to its leaf and record that leaf's probe rank for its ``query``."""
    leaves = part.tree.leaves_of(to_matrix(pairs["embedding"]))
    probe_orders = map(part.tree.best_bins, to_matrix(pairs["query"]))
    probe_ranks = pairs["turn"].to_numpy() * (
        1 + np.fromiter(map(indexOf, probe_orders, leaves.tolist()), int)
    )
    projected = pairs.select(["query_id", "query", "embedding"])
    yield part.send(projected.append_column("turn", pa.array(probe_ranks)), leaves)


def _calibrate_probe_limit(
    index: VectorIndex, query_sample: DataFrame, k: int, target_recall: float
) -> int:
    """Find the probe rank limit at which ``query_sample`` reaches ``target_recall`` with a margin."""
    pairs = _find_exact_neighbours(index.rows, query_sample, k).join(
        query_sample.toDF("query_id", "query"), "query_id"
    )
    # Safe to broadcast: there are at most k pairs per sampled query.
    pairs = index.rows.join(broadcast(materialize(pairs)), "vec_id")
    pairs = pairs.selectExpr("query_id", "query", "embedding", "1L AS turn")
    traced = index.descend(pairs, _trace_probe_ranks, pairs.schema.toDDL())
    by_query = traced.groupBy("query_id").agg(collect_list("turn"))
    required_ranks, probe_limit = [
        np.array(ranks) for _, ranks in sorted(by_query.collect())
    ], 1
    while required_ranks:
        recalls = np.array([np.mean(ranks <= probe_limit) for ranks in required_ranks])
        if recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= min(
            target_recall, 1
        ):
            break
        probe_limit = ceil(1.1 * probe_limit)
    return probe_limit


def _generate_probes(
    part: Subtree, batch: pa.RecordBatch, last_turn: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and cell, with the ``leaves`` to search and their lowest probe rank."""
    for offset in range(0, len(batch), _PROBE_BATCH_SIZE):
        queries, probe_leaves, probe_ranks = (
            batch.slice(offset, _PROBE_BATCH_SIZE),
            defaultdict(list),
            {},
        )
        for row, query in enumerate(to_matrix(queries["embedding"])):
            parent_rank = queries["turn"][row].as_py()
            n_candidates = 0
            for local_rank, leaf in enumerate(part.tree.best_bins(query), 1):
                if parent_rank * local_rank > last_turn and n_candidates > k:
                    break
                probe_leaves[row, part.cells[leaf]].append(leaf)
                probe_ranks.setdefault(
                    (row, part.cells[leaf]), parent_rank * local_rank
                )
                n_candidates += part.tree.sizes[leaf]
        probes = (
            queries.select(["vec_id", "embedding"])
            .take([row for row, _ in probe_leaves])
            .append_column("turn", pa.array(probe_ranks.values(), pa.int64()))
            .append_column(
                "leaves", pa.array(probe_leaves.values(), pa.list_(pa.int32()))
            )
        )
        yield part.send(
            probes, np.array([leaves[0] for leaves in probe_leaves.values()])
        )


def _search_leaves(
    probes: pa.RecordBatch, rows: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    leaves, leaf_of_row = np.unique(rows["leaf"].to_numpy(), return_inverse=True)
    leaf_indices = pc.index_in(
        pc.list_flatten(probes["leaves"]), pa.array(leaves)
    ).fill_null(-1)
    probe_mask = np.zeros((len(probes), len(leaves) + 1), bool)
    probe_mask[
        pc.list_parent_indices(probes["leaves"]).to_numpy(), leaf_indices.to_numpy()
    ] = True
    yield _find_k_nearest(probes, rows, k, probe_mask[:, leaf_of_row])


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = TARGET_RECALL,
    branching: int = BRANCHING,
    leaf_rows: int = LEAF_ROWS,
    sample_values: int = SAMPLE_VALUES,
    calibration_queries: int = CALIBRATION_QUERIES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id. A vector is dropped if it is null or zero, contains a null or non-finite value, or
    does not have the most common dimension in ``vectors``. Rows are deduplicated with
    :func:`~tickloom.llm.corpus.deduplicate_by_key`. If either input is empty, so is the result.
    Only the tree is fitted on samples, of at most ``sample_values`` components per subtree;
    ``target_recall`` is checked on ``calibration_queries`` queries against all rows.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance in
        double precision. Ties are broken by ascending ``vec_id``.
    """
    spark = vectors.sparkSession
    vectors = _usable(vectors)
    length_counts = vectors.groupBy(size("embedding").alias("length")).count()
    dimensions, _ = length_counts.orderBy(desc("count"), "length").first() or (0, 0)
    has_valid_size = size("embedding") == dimensions
    vectors = vectors.filter(has_valid_size)
    queries = materialize(_usable(queries).filter(has_valid_size))
    if not (n_queries := queries.count()):
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )

    # Among duplicate vectors, only the k + 1 with the smallest ids can be in any query's top k.
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    vectors = materialize(
        vectors.withColumn("n", duplicate_rank).filter(col("n") <= k + 1).drop("n")
    )
    config = TreeConfig(
        branching, leaf_rows, block_rows, max(256, sample_values // dimensions)
    )
    index = VectorIndex(vectors, config)
    draw = uniform("vec_id") * n_queries
    query_sample = sample_lowest_draws(
        queries, draw, "vec_id", max(16, calibration_queries)
    )
    probe = partial(
        _generate_probes,
        last_turn=_calibrate_probe_limit(index, query_sample, k, target_recall),
        k=k,
    )

    queries = queries.selectExpr("*", "1L AS turn")
    probes = index.descend(
        queries, probe, f"{queries.schema.toDDL()}, leaves array<int>"
    )
    candidates = apply_to_block_pairs(
        probes, index.rows, block_rows, partial(_search_leaves, k=k), _NEIGHBOUR_SCHEMA
    )
    return _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")
