"""A hierarchical k-means tree index whose depth scales with the data.

A bounded sample can only fit a tree of bounded size, so the index is built from subtrees, one tier
at a time. The root subtree is broadcast. An oversized leaf is flagged ``deep``, and a task fits
another subtree to a sample of its rows. Those subtrees are stored in a DataFrame, and rows are
shuffled to them. Each tier multiplies the leaf count by thousands, so leaves stay small and few
tiers are needed at any scale.

Rows are grouped by ``cell``: one deep leaf, or a range of adjacent small leaves. Large cells are
split into tiles so that no task processes more than one block of their rows at a time.
"""

import heapq
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickloom.llm.arrays import mix64, lengths_to_offsets
from tickloom.llm.batches import broadcast_model
from tickloom.llm.corpus import sample_lowest_draws, uniform
from tickloom.operators.joins import join_summary
from tickloom.storage.scratch import materialize

_MIN_LEAF_SAMPLE = 16
_KMEANS_ITERATIONS = 10


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), min(num_clusters, len(points)), replace=False)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _nearest_centroid(points, centroids)
        membership = np.unique(nearest)[:, None] == nearest
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids


@dataclass(frozen=True)
class KMeansTree:
    """Stores child IDs and centroids per internal node, and the sample count per leaf.

    Nodes are numbered depth-first from 0.
    """

    branches: dict[int, tuple[list[int], np.ndarray]]
    sizes: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_points: float
    ) -> "KMeansTree":
        """Split ``sample`` until each leaf has at most ``leaf_points`` points or cannot be split."""
        branches = {}
        sizes = []
        rng = np.random.default_rng(0)
        stack = [([], sample)]
        while stack:
            siblings, points = stack.pop()
            siblings.append(node := len(sizes))
            if len(points) > leaf_points:
                centroids = _k_means(points, branching, rng)
                nearest = _nearest_centroid(points, centroids)
                if len(non_empty := np.unique(nearest)) > 1:
                    branches[node] = (children := [], centroids[non_empty])
                    stack += [
                        (children, points[nearest == child])
                        for child in non_empty[::-1]
                    ]
            sizes.append(0 if node in branches else len(points))
        return cls(branches, np.array(sizes))

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf ID, following the nearest centroid at every level."""
        leaves = np.empty(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if node in self.branches:
                children, centroids = self.branches[node]
                nearest = _nearest_centroid(points[rows], centroids)
                stack += [(children[i], rows[nearest == i]) for i in np.unique(nearest)]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order for ``query``."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node in self.branches:
                children, centroids = self.branches[node]
                distances = ((centroids - query) ** 2).sum(axis=1).tolist()
                (_, node), *unvisited = sorted(zip(distances, children))
                for branch in unvisited:
                    heapq.heappush(queue, branch)
            yield node


@dataclass(frozen=True)
class Subtree:
    """A subtree of the index, with the cell ID and ``deep`` flag of each leaf."""

    tree: KMeansTree
    cells: np.ndarray
    deep: np.ndarray

    def send(self, rows: pa.RecordBatch, leaves: np.ndarray) -> pa.RecordBatch:
        """Append ``cell`` and ``deep`` columns to ``rows`` based on their assigned ``leaves``."""
        rows = rows.append_column("cell", pa.array(self.cells[leaves]))
        return rows.append_column("deep", pa.array(self.deep[leaves]))


# Routes a subtree's input rows to one or more of its leaves.
SubtreeFunction = Callable[[Subtree, pa.RecordBatch], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class TreeConfig:
    """The branching factor and the target row counts per leaf, cell and subtree sample."""

    branching: int
    leaf_rows: int
    block_rows: int
    sample_rows: int

    def fit(self, sample: pa.Table, num_rows: int, cell: int = 0) -> Subtree:
        """Fit a subtree for a ``cell`` of ``num_rows`` rows. An unsplittable cell is never deep."""
        scale = num_rows / len(sample)
        leaf_points = max(_MIN_LEAF_SAMPLE, self.leaf_rows / scale)
        tree = KMeansTree.fit(
            to_matrix(sample["embedding"]), self.branching, leaf_points
        )
        estimated_rows = np.ceil(scale * tree.sizes).astype(int)
        is_deep = (estimated_rows > max(self.block_rows, self.leaf_rows)) & bool(
            tree.branches
        )
        block_ids = (
            len(estimated_rows)
            + lengths_to_offsets(estimated_rows * ~is_deep)[:-1] // self.block_rows
        )
        local_ids = np.where(is_deep, np.arange(len(estimated_rows)), block_ids).astype(
            np.uint64
        )
        return Subtree(
            tree,
            mix64(mix64(np.array([cell]).view(np.uint64)) + local_ids).view(np.int64),
            is_deep,
        )


def apply_to_block_pairs(
    left: DataFrame,
    right: DataFrame,
    block_rows: int,
    kernel: Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[pa.RecordBatch]],
    output_schema: str,
) -> DataFrame:
    """Apply ``kernel`` to every pair of ``left`` and ``right`` blocks in the same ``cell``."""

    def count_blocks(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / block_rows).alias(alias))

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        """Hash each row to a ``salt_col`` block and replicate it to all ``replica_col`` blocks."""
        with_counts = join_summary(df, skewed_cells, ["cell"], "left").fillna(
            1, ["x", "y"]
        )
        replica_ids = explode(sequence(lit(0), col(replica_col) - 1))
        return with_counts.withColumns(
            {
                salt_col: pmod(xxhash64(df.columns[0]), salt_col),
                replica_col: replica_ids,
            }
        )

    def apply_kernel(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        if not len(left_block) or not len(right_block):
            return pa.table({})
        batches = (
            pa.concat_batches(block.to_batches()) for block in (left_block, right_block)
        )
        return pa.Table.from_batches(kernel(*batches))

    skewed_cells = (
        count_blocks(left, "x")
        .join(count_blocks(right, "y"), "cell")
        .filter("x * y > 1")
    )
    tile_key = ("cell", "x", "y")
    cogrouped = (
        assign_tiles(left, "x", "y")
        .groupBy(*tile_key)
        .cogroup(assign_tiles(right, "y", "x").groupBy(*tile_key))
    )
    return cogrouped.applyInArrow(apply_kernel, output_schema)


def _assign_to_leaves(part: Subtree, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    leaves = part.tree.leaves_of(to_matrix(rows["embedding"]))
    assigned = rows.select(["vec_id", "embedding"]).append_column(
        "leaf", pa.array(leaves)
    )
    yield part.send(assigned, leaves)


class VectorIndex:
    """A k-means tree index over a non-empty DataFrame of ``vec_id`` and ``embedding``.

    Attributes:
        rows: Every vector with its assigned ``cell`` and its ``leaf`` within that cell.
        tiers: One DataFrame per tier below the root, with ``cell`` and a pickled subtree ``part``.
    """

    def __init__(self, vectors: DataFrame, config: TreeConfig):
        num_rows = vectors.count()
        sample = sample_lowest_draws(
            vectors, uniform("vec_id") * num_rows, "vec_id", config.sample_rows
        )
        self._shape = config
        self._top = broadcast_model(config.fit(sample.toArrow(), num_rows))
        self.tiers: list[DataFrame] = []
        self.rows = self._walk(
            vectors, _assign_to_leaves, f"{vectors.schema.toDDL()}, leaf int", grow=True
        )

    def descend(
        self, rows: DataFrame, route_fn: SubtreeFunction, schema: str
    ) -> DataFrame:
        """Route ``rows`` through the tiers with ``route_fn`` until all reach non-deep leaves.

        ``route_fn`` must produce the columns in ``schema`` and pass them through
        :meth:`Subtree.send`. The first column is hashed to distribute a skewed cell across tasks.
        """
        return self._walk(rows, route_fn, schema, grow=False)

    def _walk(
        self, rows: DataFrame, route_fn: SubtreeFunction, schema: str, grow: bool
    ) -> DataFrame:
        get_root = self._top
        output_schema = f"{schema}, cell long, deep boolean"

        def route_root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from route_fn(get_root(), batch)

        def route_subtree(
            batch: pa.RecordBatch, subtrees: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            return route_fn(pickle.loads(subtrees["part"][0].as_py()), batch)

        tier_outputs = [materialize(rows.mapInArrow(route_root, output_schema))]
        while True:
            deep_rows = tier_outputs[-1].filter("deep")
            if grow and not deep_rows.isEmpty():
                self.tiers.append(self._fit_tier(deep_rows))
            if len(tier_outputs) > len(self.tiers):
                return (
                    reduce(DataFrame.union, tier_outputs)
                    .filter("NOT deep")
                    .drop("deep")
                )
            subtrees, block_rows = (
                self.tiers[len(tier_outputs) - 1],
                self._shape.sample_rows,
            )
            tier_outputs.append(
                materialize(
                    apply_to_block_pairs(
                        deep_rows, subtrees, block_rows, route_subtree, output_schema
                    )
                )
            )

    def _fit_tier(self, rows: DataFrame) -> DataFrame:
        config = self._shape

        def fit_subtree(sample: pa.Table) -> pa.Table:
            cell, num_rows = (sample[name][0].as_py() for name in ("cell", "count"))
            subtree = config.fit(
                sample.sort_by("draw").slice(0, config.sample_rows), num_rows, cell
            )
            return pa.table({"cell": [cell], "part": [cloudpickle.dumps(subtree)]})

        with_counts = join_summary(
            rows, rows.groupBy("cell").count(), ["cell"], counted_by="count"
        )
        with_draws = with_counts.withColumn(
            "draw", uniform("vec_id", "cell") * col("count")
        )
        samples = with_draws.filter(col("draw") < config.sample_rows).groupBy("cell")
        return materialize(samples.applyInArrow(fit_subtree, "cell long, part binary"))
