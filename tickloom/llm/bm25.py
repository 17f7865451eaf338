"""Exact BM25 retrieval over all passages of a corpus.

The inverted index is sharded by passage, so a frequent term's postings are spread over many tasks.
Document frequencies and the mean passage length are corpus-wide, and every query runs against every
shard. Each shard computes a cheap upper bound on each passage's score, and computes exact scores
only for the passages that the bound does not prune.
"""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
)
from tickloom.llm.batches import make_binary_array, get_bytes_and_offsets
from tickloom.storage.filesystem import FileSystem
from tickloom.storage.scratch import materialize, scratch_folder

# Maps the token ``ids`` of passages to their word hashes and the word count of each passage.
WordHasher = Callable[[pa.Array | pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]

# BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
# Multiples of this step sum without rounding error, so identical passages tie across shards.
_WEIGHT_QUANTIZATION_STEP = 2.0**-36
# A term shared by more than this fraction of (passage, similar query) pairs is faster to sum with a
# matrix product. Terms that exceed the matrix size limits are summed like rare terms.
_DENSE_PAIRS = 1 / 128
_DENSE_CELLS = 2**23
_DENSE_ROWS = 2**11
# float32 is exact to 24 bits, so the sums of two passages can be packed into one value.
_SUM_BITS = 12
# A query with less than this fraction of the dense matrix's terms is faster to sum row by row.
_SPARSE_ROW_FRACTION = 1 / 16
# Batch sizes: passages per word hashing call, queries per matrix product, and queries per lookup.
_SPELLED, _MULTIPLIED, _LOOKED_UP = 128, 192, 16
_BOUND_CELLS = 2**21
# Postings per fetched block, and postings per batch when computing weights.
_LINE, _WEIGHED = 16, 2**14
# If the candidates exceed both this count and this fraction, it is faster to score every passage.
_CROWD, _CROWD_SHARE = 64, 1 / 16
# Shards are stored and transferred in small parts to keep the executors' native buffers small.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**20
_PART_BYTES = 2**13
# Each shard is written as one Parquet row group, so a single task reads all its parts in order.
_SINGLE_ROW_GROUP_OPTIONS = {"maxRecordsPerFile": 0, "parquet.block.size": 2**30}
# Sample size for fitting the bands, and number of bands. Bands only affect shard assignment.
_BAND_SAMPLE, _BANDS = 2048, 16
# Approximate limit on the rows returned by one search, across all tasks.
_ANSWER_ROWS = 2**20
# Rebuild the shards once at most this fraction of their load is still active.
_REBUILD_THRESHOLD = 1 / 3


def _rarity(doc_freq: np.ndarray, passages: int) -> np.ndarray:
    """Return the inverse document frequency (IDF), 0 for terms in at least half the passages."""
    return np.maximum(0, np.log((passages - doc_freq + 0.5) / (doc_freq + 0.5)))


def _damping(lengths: np.ndarray, mean_length: float) -> np.ndarray:
    return _K1 * (1 - _B + _B * lengths / max(mean_length, 1e-9))


def _weights(
    idf: np.ndarray, term_freq: np.ndarray, length_norm: np.ndarray
) -> np.ndarray:
    """Return each term's contribution to a passage's score, in whole quantization steps."""
    weights = term_freq * (_K1 + 1)
    weights /= term_freq + length_norm
    weights *= idf
    weights *= 1 / _WEIGHT_QUANTIZATION_STEP
    return np.rint(weights, out=weights)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _lookup_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each of ``values`` in ``sorted_keys``, or -1 if it is missing."""
    idx = np.searchsorted(sorted_keys, values)
    return np.where(
        (idx < len(sorted_keys)) & (np.append(sorted_keys, 0)[idx] == values), idx, -1
    )


def _factorize(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``words`` and the index of each input word among them."""
    encoded = words.dictionary_encode()
    terms, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return terms, inverse.astype(np.int32)[encoded.indices.to_numpy()]


def _hash_words(
    ids: pa.Array | pa.ChunkedArray, spell: WordHasher
) -> tuple[np.ndarray, ...]:
    parts = [
        spell(ids.slice(start, _SPELLED)) for start in range(0, len(ids), _SPELLED)
    ]
    return tuple(map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class _Postings:
    """Sorted ``terms`` with their document frequencies, ``passages`` and term frequencies."""

    terms: np.ndarray
    counts: np.ndarray
    passages: np.ndarray
    frequency: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, lengths: np.ndarray) -> "_Postings":
        pairs = np.empty((len(words), 2), "<i4")
        terms, pairs[:, 1] = _factorize(pa.array(words.view(np.int64)))
        pairs[:, 0] = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        keys = pairs.reshape(-1).view("<i8")
        is_first = np.ones(len(words) + 1, bool)
        keys.sort()
        is_first[1:-1] = keys[1:] != keys[:-1]
        term_freq = _downcast(np.diff(_downcast(np.flatnonzero(is_first))))
        counts = np.bincount(pairs[:, 1][is_first[:-1]])
        passages = pairs[:, 0][is_first[:-1]]
        return cls(terms, _downcast(counts), _downcast(passages), term_freq, lengths)


class Bm25Index:
    """An in-memory inverted index built from word hashes and per-passage word counts.

    If the passages are a subset of a larger corpus, pass its ``idf`` function and ``mean_length``.
    """

    def __init__(
        self,
        words: np.ndarray,
        lengths: np.ndarray,
        idf: Callable[[np.ndarray], np.ndarray] | None = None,
        mean_length: float | None = None,
    ):
        postings = _Postings.of(words, lengths)
        counts = postings.counts.astype(int)
        passages = postings.passages
        term_idf = idf(postings.terms) if idf else _rarity(counts, len(lengths))
        norms = _damping(lengths, mean_length or lengths.mean())
        self._weights = _weights(
            np.repeat(term_idf, counts), postings.frequency, norms[passages]
        )
        self._passages = passages
        self._starts = lengths_to_offsets(counts)
        self._counts = np.where(term_idf > 0, counts, 0)
        self._terms = lengths_to_sequence_ids(counts)[
            np.argsort(passages, kind="stable")
        ]
        self._offsets = lengths_to_offsets(
            np.bincount(passages, minlength=len(lengths))
        )

    def scores(self, seed: int) -> np.ndarray:
        """Return every passage's BM25 score, using all terms of passage ``seed`` as the query."""
        terms = self._terms[self._offsets[seed] : self._offsets[seed + 1]]
        idx = concat_ranges(self._starts[terms], self._counts[terms])
        size = len(self._offsets) - 1
        return (
            np.bincount(self._passages.take(idx), self._weights.take(idx), size)
            * _WEIGHT_QUANTIZATION_STEP
        )


def _top_k_lower_bounds(values: np.ndarray, top_k: np.ndarray) -> np.ndarray:
    """Return a lower bound, usually tight, on the ``top_k``-th largest value of each row."""
    size = values.shape[1]
    width = min(size, max(256, 8 * top_k.max()))
    maxima = values[:, : size // width * width].reshape(len(values), -1, width).max(1)
    maxima.sort(kind="stable")
    return maxima[np.arange(len(maxima)), np.maximum(width - top_k, 0)]


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Equivalent to ``np.flatnonzero``, but faster when ``mask`` is sparse."""
    packed = np.packbits(mask)
    byte_idx = np.flatnonzero(packed > 0)
    bits = np.flatnonzero(np.unpackbits(packed.take(byte_idx)).view(bool))
    return 8 * byte_idx.take(bits >> 3) + (bits & 7)


@dataclass(frozen=True)
class _Words:
    """The term ids (``numbers``) of a batch of queries, delimited per query by ``offsets``."""

    numbers: np.ndarray
    offsets: np.ndarray

    def of_queries(self, first: int, count: int) -> "_Words":
        offsets = self.offsets[first : first + count + 1]
        return _Words(self.numbers[offsets[0] : offsets[-1]], offsets - offsets[0])

    def renumbered(self, id_map: np.ndarray) -> "_Words":
        """Remap the term ids through ``id_map``, dropping those that map to -1."""
        term_ids = id_map.take(self.numbers)
        idx = np.flatnonzero(term_ids >= 0)
        return _Words(term_ids.take(idx), np.searchsorted(idx, self.offsets))


class _PaddedLayout:
    """The layout of lists with lengths ``counts``, each zero-padded to blocks of size ``_LINE``."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts
        self._starts = lengths_to_offsets(-(-counts // _LINE))

    def holding(self, values: np.ndarray) -> np.ndarray:
        """Pack the concatenated ``values`` of all lists into zero-padded blocks."""
        runs = np.stack([self._counts, -self._counts % _LINE], 1).ravel()
        blocks = np.zeros((self._starts[-1], _LINE), values.dtype)
        blocks.ravel()[
            np.repeat(np.tile([True, False], len(self._counts)), runs)
        ] = values
        return blocks

    def of(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block indices of the given lists and the number of blocks in each list."""
        starts = self._starts.take(list_ids)
        counts = self._starts.take(list_ids + 1) - starts
        return concat_ranges(starts, counts), counts


def _select_frequent_terms(
    counts: np.ndarray, query_freq: np.ndarray | float, size: int
) -> np.ndarray:
    """Return a mask of terms for the dense matrix, given how many of ``size`` passages have each."""
    pairs = counts * query_freq
    # Queries in another language lack this shard's common terms, so they skip the matrix product.
    term_weights = np.square(pairs)
    dense_fraction = (term_weights * query_freq).sum() / max(term_weights.sum(), 1e-9)
    cutoff = _DENSE_PAIRS * size * dense_fraction
    max_rows = min(_DENSE_ROWS, _DENSE_CELLS // size)
    return pairs > np.sort(pairs[pairs > cutoff])[::-1][max_rows:].max(initial=cutoff)


class _Scorer:
    """Finds the top-scoring passages in the ``eligible`` mask, given postings and their ``idf``.

    Upper bounds are sums of weights rounded up to coarse units, so they fit in the CPU caches.
    Frequent terms are summed for many queries at once. Exact scores come from a forward index of
    each passage's terms. ``query_freq`` is the fraction of queries that contain each term.
    """

    def __init__(
        self,
        postings: _Postings,
        eligible: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        query_freq: np.ndarray | float = 1.0,
    ):
        self._size = int(np.count_nonzero(eligible))
        self._columns = {}
        self._damping = _damping(postings.lengths[eligible], mean_length)
        active = eligible[postings.passages] & np.repeat(
            idf * query_freq > 0, postings.counts
        )
        counts = np.diff(
            np.searchsorted(np.flatnonzero(active), lengths_to_offsets(postings.counts))
        )
        self._passages = _downcast(np.cumsum(eligible) - eligible)[
            postings.passages[active]
        ]
        self._frequency = postings.frequency[active]
        present = counts > 0
        self._numbers = np.append(np.where(present, np.cumsum(present) - 1, -1), -1)
        self._counts = counts[present]
        self._rarity = idf[present]
        self._starts = lengths_to_offsets(self._counts)
        is_frequent = _select_frequent_terms(counts, query_freq, self._size)[present]
        self._rows = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1).astype(
            np.int16
        )
        self._fill_passages()

        is_dense = np.repeat(is_frequent, self._counts)
        quantized = self._round_up(is_dense)
        self._fill_matrix(
            self._counts[is_frequent], self._passages[is_dense], quantized[is_dense]
        )
        self._by_term = _PaddedLayout(self._counts * ~is_frequent)
        self._rare_passages = self._by_term.holding(self._passages[~is_dense])
        self._rare_weights = self._by_term.holding(quantized[~is_dense])

    def _fill_passages(self) -> None:
        self._by_passage = _PaddedLayout(
            np.bincount(self._passages, minlength=self._size)
        )
        order = np.argsort(self._passages, kind="stable")
        terms = np.repeat(_downcast(np.arange(1, len(self._counts) + 1)), self._counts)
        # Term ids are 1-based here because 0 is used for padding.
        self._own_terms = self._by_passage.holding(terms.take(order))
        self._own_frequency = self._by_passage.holding(self._frequency.take(order))

    def _round_up(self, is_dense: np.ndarray) -> np.ndarray:
        """Quantize all weights upward, using the finest unit at which no passage's sums overflow."""
        weights = np.repeat(self._rarity, self._counts)
        for start in range(0, len(weights), _WEIGHED):
            chunk = slice(start, start + _WEIGHED)
            norms = self._damping.take(self._passages[chunk])
            weights[chunk] = _weights(weights[chunk], self._frequency[chunk], norms)

        def compute_unit(
            passages: np.ndarray, weights: np.ndarray, max_sum: int
        ) -> float:
            headroom = max_sum - np.bincount(passages)
            return np.ceil(np.bincount(passages, weights) / headroom).max(initial=1)

        dtype = np.min_scalar_type(
            max(2**8, 2 * np.bincount(self._passages).max(initial=0))
        )
        self._unit = max(
            compute_unit(self._passages[is_dense], weights[is_dense], 2**_SUM_BITS - 1),
            compute_unit(self._passages, weights, np.iinfo(dtype).max),
        )
        weights /= self._unit
        return np.ceil(weights, out=weights).astype(dtype)

    def _fill_matrix(
        self, counts: np.ndarray, passages: np.ndarray, quantized: np.ndarray
    ) -> None:
        """Build the dense matrix, packing the second half of the passages into the upper bits."""
        rows = np.repeat(_downcast(np.arange(len(counts))), counts)
        half = -(-self._size // 2)
        unpacked = np.zeros((len(counts), 2 * half), np.uint16)
        unpacked[rows, passages] = quantized
        self._paired = unpacked[:, half:] * np.float32(2**_SUM_BITS)
        self._paired += unpacked[:, :half]

    def queries(
        self, terms: np.ndarray, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, _Words]]:
        """Yield, per query batch, all passages' upper bounds and the query terms indexed here.

        ``offsets`` delimits each query's ``words``. ``terms`` maps them to shard term ids, or -1.
        """
        id_map = self._numbers.astype(np.int32)[terms]
        batch_size = min(_MULTIPLIED, max(1, _BOUND_CELLS // self._size))
        for first in range(0, len(offsets) - 1, batch_size):
            batch = (
                _Words(words, offsets).of_queries(first, batch_size).renumbered(id_map)
            )
            sums = self._paired_sums(batch.renumbered(self._rows))
            for start in range(0, len(sums), _LOOKED_UP):
                sub_batch = batch.of_queries(start, _LOOKED_UP)
                yield self._bounds(
                    sums[start : start + _LOOKED_UP], sub_batch
                ), sub_batch

    def _paired_sums(self, rows: _Words) -> list[np.ndarray]:
        """Sum each query's ``rows`` of the dense matrix."""
        counts = np.diff(rows.offsets)
        query_matrix = np.zeros((len(counts), len(self._paired)), np.float32)
        query_matrix[lengths_to_sequence_ids(counts), rows.numbers] = 1
        dense_mask = counts >= _SPARSE_ROW_FRACTION * len(self._paired)
        products = iter(query_matrix[dense_mask] @ self._paired)
        return [
            (
                next(products)
                if is_dense
                else self._paired.take(rows.numbers[start:stop], 0).sum(0)
            )
            for is_dense, (start, stop) in zip(
                dense_mask.tolist(), pairwise(rows.offsets.tolist())
            )
        ]

    def _bounds(self, sums: list[np.ndarray], words: _Words) -> np.ndarray:
        """Compute upper bounds by unpacking ``sums`` and adding the weights of the rare ``words``."""
        packed = np.array(sums, np.int32)
        half = self._paired.shape[1]
        bounds = np.empty((len(sums), self._size), self._rare_weights.dtype)
        bounds[:, :half] = packed
        bounds[:, :half] &= 2**_SUM_BITS - 1
        packed >>= _SUM_BITS
        bounds[:, half:] = packed[:, : self._size - half]
        blocks, counts = self._by_term.of(words.numbers)
        for row, (start, stop) in zip(
            bounds, pairwise(lengths_to_offsets(counts)[words.offsets].tolist())
        ):
            passages = self._rare_passages.take(blocks[start:stop], 0).ravel()
            np.add.at(
                row, passages, self._rare_weights.take(blocks[start:stop], 0).ravel()
            )
        return bounds

    def contenders(
        self,
        bounds: np.ndarray,
        words: _Words,
        thresholds: np.ndarray | float,
        top_k: np.ndarray | int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells that may reach their query's threshold and top k, with exact scores.

        A cell is a flat, row-major index into the query-by-passage matrix.
        """
        # Score the highest bounds first. The lowest of k exact scores is a threshold for the rest.
        top_k = np.full(len(bounds), top_k)
        initial_thresholds = np.maximum(
            thresholds, _top_k_lower_bounds(bounds, top_k) * self._unit
        )
        initial = _sparse_flatnonzero(self._passing(bounds, initial_thresholds, top_k))
        sizes = np.bincount(initial // self._size, minlength=len(top_k))
        initial = initial[
            concat_ranges(lengths_to_offsets(sizes)[:-1], np.minimum(sizes, top_k))
        ]
        scores = self._scores(words, initial)
        min_scores = np.where(sizes < top_k, 0, np.inf)
        np.minimum.at(min_scores, initial // self._size, scores)
        thresholds = np.maximum(thresholds, min_scores)
        scored = [(initial, scores)]

        passing = self._passing(bounds, thresholds, top_k)
        passing.put(initial, False)
        pending = _sparse_flatnonzero(passing)
        needs_scan = np.bincount(pending // self._size) > max(
            _CROWD, _CROWD_SHARE * self._size
        )
        for query in np.flatnonzero(needs_scan):
            query_scores = self._all_scores(words.of_queries(query, 1).numbers)
            best = np.flatnonzero(passing[query])
            best = best[np.argsort(-query_scores[best], kind="stable")[: top_k[query]]]
            scored.append((query * self._size + best, query_scores[best]))

        pending = pending[~needs_scan[pending // self._size]]
        cells, scores = map(
            np.concatenate, zip(*scored, (pending, self._scores(words, pending)))
        )
        meets_threshold = scores >= thresholds[cells // self._size]
        return cells[meets_threshold], scores[meets_threshold]

    def _passing(
        self, bounds: np.ndarray, thresholds: np.ndarray, top_k: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``bounds`` that meet their query's threshold."""
        min_bounds = np.minimum(
            np.ceil(thresholds / self._unit), np.iinfo(bounds.dtype).max
        )
        passing = bounds >= np.maximum(min_bounds, 1).astype(bounds.dtype)[:, None]
        # Passages that share no term with a query all tie, so only the first k can be needed.
        for query in np.flatnonzero(min_bounds == 0):
            passing[query, : top_k[query]] = True
        return passing

    def _scores(self, words: _Words, cells: np.ndarray) -> np.ndarray:
        """Compute exact scores for ``cells``, using a bitmask of the queries containing each term."""
        queries, passages = np.divmod(cells, self._size)
        bits = _downcast(1 << np.arange(len(words.offsets) - 1))
        query_masks = np.zeros(len(self._counts) + 1, bits.dtype)
        np.add.at(
            query_masks[1:], words.numbers, np.repeat(bits, np.diff(words.offsets))
        )
        blocks, counts = self._by_passage.of(passages)
        terms = self._own_terms.take(blocks, 0).ravel()
        cell_idx = lengths_to_sequence_ids(counts)
        idx = np.flatnonzero(
            query_masks.take(terms) & np.repeat(bits[queries], _LINE * counts) > 0
        )
        tf = self._own_frequency.take(blocks, 0).take(idx)
        cell_idx = cell_idx.take(idx // _LINE)
        idf = self._rarity.take(terms.take(idx) - 1)
        norms = self._damping[passages]
        return np.bincount(
            cell_idx, _weights(idf, tf, norms.take(cell_idx)), len(cells)
        )

    def _all_scores(self, terms: np.ndarray) -> np.ndarray:
        """Compute the exact score of every passage, caching the contributions of frequent terms."""
        is_frequent = self._rows.take(terms) >= 0
        scores = self._summed(terms[~is_frequent])
        for term in terms[is_frequent].tolist():
            if term not in self._columns:
                self._columns[term] = self._summed(np.array([term]))
            scores += self._columns[term]
        return scores

    def _summed(self, terms: np.ndarray) -> np.ndarray:
        idx = concat_ranges(self._starts[terms], counts := self._counts[terms])
        passages = self._passages.take(idx)
        idf = np.repeat(self._rarity[terms], counts)
        weights = _weights(idf, self._frequency.take(idx), self._damping[passages])
        return np.bincount(passages, weights, self._size).astype(float, copy=False)


def _compute_token_profiles(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return unit vectors that are close for passages with similar tokens, e.g. in one language."""
    data, offsets = get_bytes_and_offsets(ids)
    counts = [
        np.bincount(data[start:stop], minlength=256)
        for start, stop in pairwise(offsets)
    ]
    return np.sqrt(np.reshape(counts, (-1, 256)) / np.diff(offsets)[:, None])


@dataclass(frozen=True)
class _Bands:
    """Quantile bands of the corpus along the principal ``axis`` of its token profiles.

    A shard that holds a single band shares few terms with queries from distant bands.
    """

    axis: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, sample: pa.ChunkedArray) -> "_Bands":
        profiles = _compute_token_profiles(sample)
        centred = profiles - profiles.mean(0)
        axis = 2**20 * np.linalg.eigh(centred.T @ centred)[1][:, -1]
        coords = np.sort(np.rint(profiles @ axis))
        return cls(axis, coords[np.arange(1, _BANDS) * len(coords) // _BANDS])

    def deal(
        self, batches: Iterator[pa.RecordBatch], n_shards: int
    ) -> Iterator[pa.RecordBatch]:
        """Add a ``shard`` column. Duplicates that span several bands are spread across them."""
        for batch in batches:
            coords = np.rint(_compute_token_profiles(batch["ids"]) @ self.axis)
            first, last = (
                np.searchsorted(self.cuts, coords, side) for side in ("left", "right")
            )
            salt = (
                mix64(batch["doc_id"].to_numpy().view(np.uint64)) >> np.uint64(32)
            ) / 2**32
            shard = (first + salt * (last + 1 - first)) * n_shards / _BANDS
            yield batch.append_column("shard", pa.array(shard.astype(np.int32)))


def _index_shard(
    batches: Iterator[pa.RecordBatch], spell: WordHasher, doc_ids: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Index a partition as one shard, serialized in parts. ``left`` counts the remaining parts."""
    if batches := list(batches):
        table = pa.Table.from_batches(batches).sort_by("doc_id")
        buffer = io.BytesIO()
        numbers = np.searchsorted(doc_ids.value, table["doc_id"].to_numpy())
        words, lengths = _hash_words(table["ids"], spell)
        del batches, table
        pa.default_memory_pool().release_unused()
        np.savez(buffer, numbers=numbers, **vars(_Postings.of(words, lengths)))
        data = np.frombuffer(buffer.getvalue(), np.uint8)
        parts = make_binary_array(
            data, np.append(np.arange(0, len(data), _PART_BYTES), len(data))
        )
        remaining = np.arange(len(parts) - 1, -1, -1)
        shard = pa.table(
            {"words": len(words) * (remaining == 0), "left": remaining, "part": parts}
        )
        yield from shard.to_batches(_BATCH_BYTES // _PART_BYTES)


def _read_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, _Postings]]:
    buffer = io.BytesIO()
    for batch in batches:
        for remaining, part in zip(
            batch["left"].to_pylist(), batch["part"].to_pylist()
        ):
            buffer.write(part)
            if not remaining:
                buffer.seek(0)
                arrays = dict(np.load(buffer))
                buffer = io.BytesIO()
                yield arrays.pop("numbers"), _Postings(**arrays)
                pa.default_memory_pool().release_unused()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, postings in _read_shards(batches):
        yield pa.record_batch(
            {"term": postings.terms, "passages": postings.counts.astype(int)}
        )


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch], spell: WordHasher
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, lengths = _hash_words(batch["ids"], spell)
        words = words.view(np.int64)
        offsets = lengths_to_offsets(lengths)
        for start, stop in pairwise(offsets):
            words[start:stop].sort()
        is_first = np.ones(len(words) + 1, bool)
        is_first[1:-1] = words[1:] != words[:-1]
        is_first[offsets] = True
        idx = np.flatnonzero(is_first)
        distinct = pa.ListArray.from_arrays(
            np.searchsorted(idx, offsets), words[idx[:-1]]
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "words": distinct})


def _lookup_terms(
    batches: Iterator[pa.RecordBatch], terms: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        idx = _lookup_sorted(batch["term"].to_numpy(), terms.value)
        yield pa.record_batch({"at": idx, "passages": batch["passages"]}).filter(
            idx >= 0
        )


def _filter_by_doc_ids(
    batches: Iterator[pa.RecordBatch], doc_ids: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["doc_id"].to_numpy()
        allowed = doc_ids.value
        yield batch.filter(
            allowed.take(np.searchsorted(allowed, keys), mode="clip") == keys
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], request: Broadcast, mean_length: float
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k candidates across the shards of one task."""
    vocabulary, idf, words, offsets, top_k, candidate_bitmap = request.value
    top_k, thresholds = np.array(top_k), np.zeros(len(top_k))
    query_freq = np.zeros(len(vocabulary))
    np.add.at(query_freq, words, 1 / len(top_k))
    queries, hits, scores, is_last = (
        np.empty(0, dtype) for dtype in (np.int32, int, float, bool)
    )
    for numbers, postings in _read_shards(batches):
        eligible = (candidate_bitmap[numbers >> 3] >> (numbers & 7) & 1).astype(bool)
        if not eligible.any():
            continue
        terms = _lookup_sorted(vocabulary, postings.terms)
        stats = np.zeros((2, len(postings.terms) + 1))
        stats[:, terms] = idf, query_freq
        scorer = _Scorer(postings, eligible, stats[0, :-1], mean_length, stats[1, :-1])
        numbers = numbers[eligible]
        results = [(queries, hits, scores)]
        start = 0
        for bounds, query_terms in scorer.queries(terms, words, offsets):
            chunk = slice(start, start + len(bounds))
            cells, exact = scorer.contenders(
                bounds, query_terms, thresholds[chunk], top_k[chunk]
            )
            query_idx, passages = np.divmod(cells, len(numbers))
            results.append(
                ((start + query_idx).astype(np.int32), numbers.take(passages), exact)
            )
            start = chunk.stop
        del scorer
        queries, hits, scores = map(np.concatenate, zip(*results))
        sizes = np.bincount(queries, minlength=len(top_k))
        limits = np.minimum(sizes, top_k)
        order = np.lexsort((hits, -scores, queries))[
            concat_ranges(lengths_to_offsets(sizes)[:-1], limits)
        ]
        queries = queries[order]
        hits = hits[order]
        scores = scores[order]
        is_last = concat_ranges(1, limits) == top_k[queries]
        thresholds[queries[is_last]] = scores[is_last]
    yield pa.record_batch(
        [queries, scores, hits, is_last], ["query", "score", "number", "is_last"]
    )


@contextmanager
def _temporary_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` and destroy the broadcast variable on exit."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()
        pa.default_memory_pool().release_unused()


@contextmanager
def _use_small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the size of the Arrow batches that tasks receive."""
    previous = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, previous)


class CorpusIndex:
    """A distributed inverted index over ``passages``, which has ``doc_id`` and ``ids`` columns.

    A passage's *number* is its index in the sorted ``doc_ids``. Shards are approximately balanced
    by the per-passage ``loads``.
    """

    def __init__(
        self,
        passages: DataFrame,
        doc_ids: np.ndarray,
        loads: np.ndarray,
        spell: WordHasher,
        n_shards: int,
    ):
        self._passages = passages.select("doc_id", "ids")
        self._doc_ids = doc_ids
        self._spark = passages.sparkSession
        self._spell = spell
        self._cores = self._spark.sparkContext.defaultParallelism
        self._loads = loads
        self._shard_load = -(-int(loads.sum()) // n_shards)
        self._folder = scratch_folder(self._spark, "index")
        self._store_shards(loads, n_shards)
        with _use_small_batches(self._spark):
            doc_freqs = self._shards.mapInArrow(
                _count_terms, "term long, passages long"
            )
            doc_freqs = doc_freqs.groupBy("term").agg(
                F.sum("passages").alias("passages")
            )
            # Any other term either has zero IDF or occurs in only one passage.
            doc_freqs = doc_freqs.filter(
                f"passages > 1 AND 2 * passages < {len(doc_ids)}"
            )
            self._terms = materialize(doc_freqs.sortWithinPartitions("term"))
        self._mean_length = self._shards.agg(F.sum("words")).first()[0] / len(doc_ids)

    def _store_shards(self, loads: np.ndarray, n_shards: int) -> None:
        """Build and write shards for the active passages. ``loads`` is 0 for all other passages."""
        self._load, self._tasks = int(loads.sum()), min(n_shards, 2 * self._cores)
        load_offsets = np.random.default_rng(0).integers(self._load, size=_BAND_SAMPLE)
        sampled = np.searchsorted(np.cumsum(loads, dtype=int), load_offsets, "right")
        sampled, inverse = np.unique(sampled, return_inverse=True)
        assign_shards = partial(
            _Bands.of(self._ids(sampled).take(inverse)).deal, n_shards=n_shards
        )
        with _use_small_batches(self._spark), _temporary_broadcast(
            self._spark, self._doc_ids
        ) as ids_bc:
            sharded = self._passages.mapInArrow(
                assign_shards, "doc_id long, ids binary, shard int"
            )
            sharded = sharded.repartitionById(n_shards, col("shard"))
            build_index = partial(_index_shard, spell=self._spell, doc_ids=ids_bc)
            shards = sharded.mapInArrow(
                build_index, "words long, left long, part binary"
            )
            shards.write.options(**_SINGLE_ROW_GROUP_OPTIONS).parquet(
                f"{self._folder}/shards"
            )
        self._shards = self._spark.read.schema(shards.schema).parquet(
            f"{self._folder}/shards"
        )

    def narrow(self, active: np.ndarray) -> None:
        """Declare that future seeds and candidates will come only from the ``active`` mask.

        Once few passages remain, the shards are rebuilt so that searches no longer read the others.
        Passage numbers and scores still refer to the whole corpus.
        """
        loads = self._loads * active
        if (
            self._load <= self._shard_load
            or not 0 < loads.sum() <= _REBUILD_THRESHOLD * self._load
        ):
            return
        n_shards = max(
            -(-int(loads.sum()) // self._shard_load), min(self._tasks, self._cores)
        )
        old_folder, self._folder = self._folder, scratch_folder(self._spark, "index")
        fs = FileSystem(self._spark, old_folder)
        fs.remove(f"{old_folder}/shards")
        with _use_small_batches(self._spark), _temporary_broadcast(
            self._spark, self._doc_ids[active]
        ) as ids_bc:
            active_df = self._passages.mapInArrow(
                partial(_filter_by_doc_ids, doc_ids=ids_bc), self._passages.schema
            )
            self._passages = materialize(
                active_df.coalesce(n_shards), f"{self._folder}/passages"
            )
        fs.remove(old_folder)
        self._store_shards(loads, n_shards)

    def _rows(self, numbers: np.ndarray) -> DataFrame:
        keys = self._spark.createDataFrame(pa.table({"doc_id": self._doc_ids[numbers]}))
        return self._passages.join(F.broadcast(keys), "doc_id", "left_semi").coalesce(
            self._cores
        )

    def _ids(self, numbers: np.ndarray) -> pa.ChunkedArray:
        return self._rows(numbers).toArrow().sort_by("doc_id")["ids"]

    def _rarity(self, terms: np.ndarray) -> np.ndarray:
        with _temporary_broadcast(self._spark, terms) as terms_bc:
            lookup = partial(_lookup_terms, terms=terms_bc)
            idf = np.zeros(len(terms))
            matched = self._terms.coalesce(self._cores).mapInArrow(
                lookup, "at long, passages long"
            )
            idx, doc_freq = (column.to_numpy() for column in matched.toArrow().columns)
        idf[idx] = _rarity(doc_freq, len(self._doc_ids))
        return idf

    def _queries(self, seeds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the seeds in arbitrary order, their vocabulary, and their term ids and offsets."""
        extract = partial(_extract_distinct_words, spell=self._spell)
        table = (
            self._rows(seeds)
            .mapInArrow(extract, "doc_id long, words array<long>")
            .toArrow()
        )
        parts = [_factorize(chunk.flatten()) for chunk in table["words"].chunks]
        vocabulary = _factorize(
            pa.array(np.concatenate([terms for terms, _ in parts]))
        )[0]
        words = [
            np.searchsorted(vocabulary, terms).astype(np.int32)[idx]
            for terms, idx in parts
        ]
        lengths = [chunk.value_lengths().to_numpy() for chunk in table["words"].chunks]
        seeds = np.searchsorted(self._doc_ids, table["doc_id"].to_numpy())
        return (
            seeds,
            vocabulary,
            np.concatenate(words),
            lengths_to_offsets(np.concatenate(lengths)),
        )

    def part(self, numbers: np.ndarray) -> Bm25Index:
        """Build an in-memory index of the sorted passage ``numbers``, with corpus-wide scoring."""
        words = _hash_words(self._ids(numbers), self._spell)
        return Bm25Index(*words, self._rarity, self._mean_length)

    def capacity(self, top_k: np.ndarray) -> int:
        """Return how many leading seeds fit in one search, given each seed's ``top_k``."""
        return max(1, np.count_nonzero(np.cumsum(top_k) * self._tasks <= _ANSWER_ROWS))

    def neighbours(
        self, seeds: np.ndarray, top_k: np.ndarray, candidate_mask: np.ndarray
    ) -> list[np.ndarray]:
        """Return each seed's top-ranked passages among those in ``candidate_mask``.

        Seeds and results are passage numbers. Each result is an exact prefix of the full ranking,
        with at least the seed's ``top_k`` candidates, or all of them if there are fewer.
        """
        query_seeds, vocabulary, words, offsets = self._queries(seeds)
        seed_to_query = np.argsort(query_seeds)[
            np.searchsorted(np.sort(query_seeds), seeds)
        ]
        top_k = top_k[np.argsort(seed_to_query)].tolist()
        candidate_bitmap = np.packbits(candidate_mask, bitorder="little")
        request = (
            vocabulary,
            self._rarity(vocabulary),
            words,
            offsets,
            top_k,
            candidate_bitmap,
        )
        with _use_small_batches(self._spark), _temporary_broadcast(
            self._spark, request
        ) as request_bc:
            search = partial(
                _search_shards, request=request_bc, mean_length=self._mean_length
            )
            schema = "query int, score double, number long, is_last boolean"
            results = (
                self._shards.coalesce(self._tasks).mapInArrow(search, schema).toArrow()
            )
            queries, scores, numbers, is_last = (
                column.to_numpy() for column in results.columns
            )
            del results

        rankings = []
        by_query = np.argsort(queries, kind="stable")
        for idx in np.split(by_query, lengths_to_offsets(np.bincount(queries))[1:-1]):
            idx = idx[np.lexsort((numbers[idx], -scores[idx]))]
            # Past any task's k-th result, that task may have omitted a better candidate.
            cutoffs = np.flatnonzero(is_last[idx])
            rankings.append(numbers[idx[: cutoffs[0] + 1] if len(cutoffs) else idx])
        return [rankings[query] for query in seed_to_query]
