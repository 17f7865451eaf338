"""Sequence packing that places similar documents together in training sequences.

Full context windows are split off the start of a long document and emitted directly as sequences,
without a shuffle. The remainder of each document is a *passage*. A seed passage starts a window,
which is filled with its top unused BM25 neighbours from the whole corpus. A passage that overflows
is split, and its remainder seeds the next window or returns to the unused pool, so only the final
window needs padding.

A distributed search ranks all unused passages for a batch of seeds. Windows are then filled in
queue order, and a seed that runs out of candidates is retried with a greater search depth. Planning
keeps each passage's id and length in memory, and ranking is quadratic in the number of passages.
"""

import os
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, substring
from tokenizers import Tokenizer

from tickloom.llm.arrays import (
    SpanHasher,
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
)
from tickloom.llm.batches import (
    make_binary_array,
    get_bytes_and_offsets,
    broadcast_model,
    slice_batches,
)
from tickloom.llm.bm25 import Bm25Index, CorpusIndex, WordHasher
from tickloom.llm.corpus import select_texts_by_id
from tickloom.llm.tokenizing import (
    WordwiseEncoder,
    token_id_dtype,
    load_byte_level_tokenizer,
)
from tickloom.operators.joins import join_summary
from tickloom.storage.scratch import materialize, scratch_folder

CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 1
SHARD_TOKENS = 2**23

# Each passage counts as at least this many tokens, which also bounds the rows per shard.
_MIN_LOAD = 32
_SLICE_BYTES = 2**22
# Search up to this many tokens on the driver, provided they also fit in one shard.
_MEMORY_TOKENS = 2**20
# Seeds per search: kept low relative to the unused passages, so candidates rarely overlap.
_MIN_SEEDS = 4096
_MAX_SEEDS = 12288
_PASSAGES_PER_SEED = 24
# Search depth: candidates per seed and task. A seed picks the best unused passages at any depth.
_MIN_DEPTH, _FIRST_DEPTH, _MAX_DEPTH = 4, 8, 2**14
_PLACEMENTS_PER_WRITE = 2**16
_PLACEMENT_COLUMNS = ("doc_id", "skipped", "length", "sequence_id", "offset")
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


@dataclass(frozen=True)
class _Spelling:
    """Per-token lookup tables: a hash of the lowercased text (0 for separators) and a leading-space flag."""

    codes: np.ndarray
    spaced: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_Spelling":
        def hash_token(token_id: int, text: str) -> int:
            if "\N{REPLACEMENT CHARACTER}" in text:
                return token_id + 1
            return (
                zlib.crc32(text.strip().lower().encode())
                if text.strip().isalnum()
                else 0
            )

        texts = [
            tokenizer.decode([token_id])
            for token_id in range(tokenizer.get_vocab_size())
        ]
        codes = np.array(
            [hash_token(token_id, text) for token_id, text in enumerate(texts)],
            np.uint32,
        )
        return cls(codes, np.array([text.startswith(" ") for text in texts]))

    def words(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group tokens into words and return the word hashes and the word count per passage."""
        codes = self.codes.take(ids)
        is_boundary = np.append(self.spaced.take(ids) | (codes == 0), True)
        is_boundary[1:] |= codes == 0
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_spans = np.flatnonzero(codes[boundaries[:-1]])
        starts = boundaries[word_spans]
        return SpanHasher(codes)(starts, boundaries[word_spans + 1]), np.diff(
            np.searchsorted(starts, offsets)
        )


@dataclass
class _WindowChain:
    """A chain of windows, each seeded by the overflow from the previous window's last passage."""

    number: int
    seed: int
    placed: int = 0
    depth: int = _FIRST_DEPTH


class _OpenWindows:
    """The queue of open windows and the number of tokens ``left`` to place in each passage."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, window: int):
        self._doc_ids = doc_ids
        self._lengths = lengths
        self._window = window
        self._unopened = int(lengths.sum()) // window
        self._numbers = count()
        self.left, self.open = lengths.copy(), deque()

    def seed(self, limit: int) -> Iterator[tuple[int, ...]]:
        """Open windows up to a total of ``limit``, with seeds spaced evenly over unused passages."""
        if n_seeds := self._vacancies(limit):
            unused = np.flatnonzero(self.left)
            for passage in unused[:: max(1, len(unused) // n_seeds)][:n_seeds]:
                yield self._open(_WindowChain(next(self._numbers), passage))

    def fill(self, candidates: np.ndarray, limit: int) -> Iterator[tuple[int, ...]]:
        """Fill the next queued window from the ranked ``candidates``; requeue it if they run out."""
        chain = self.open.popleft()
        for rank in np.flatnonzero(self.left[candidates]):
            yield self._place(chain, passage := candidates[rank])
            if chain.placed % self._window == 0:
                if self.left[passage] and self._vacancies(limit):
                    # The next seed faces similar contention, so request a multiple of the depth used.
                    depth = 4 * chain.depth * int(rank + 1) // len(candidates)
                    depth = min(max(depth, chain.depth // 2, _MIN_DEPTH), _MAX_DEPTH)
                    yield self._open(
                        _WindowChain(chain.number, passage, chain.placed, depth)
                    )
                return
        chain.depth = min(4 * chain.depth, _MAX_DEPTH)
        self.open.append(chain)

    def _vacancies(self, limit: int) -> int:
        """Count free slots. At most a third of the remaining windows are open, leaving seeds a choice."""
        max_open = max(1, min(limit, (self._unopened + len(self.open)) // 3))
        return max(0, max_open - len(self.open))

    def _open(self, chain: _WindowChain) -> tuple[int, ...]:
        self._unopened -= 1
        self.open.append(chain)
        return self._place(chain, chain.seed)

    def _place(self, chain: _WindowChain, passage: int) -> tuple[int, ...]:
        """Add a piece to the chain and return its placement. Chained windows get odd sequence ids."""
        window_index, offset = divmod(chain.placed, self._window)
        skipped = int(self._lengths[passage] - self.left[passage])
        length = min(int(self.left[passage]), self._window - offset)
        self.left[passage] -= length
        chain.placed += length
        return (
            self._doc_ids[passage],
            skipped,
            length,
            2 * (chain.number << 32 | window_index) + 1,
            offset,
        )


def _get_passage_lengths(
    passages: DataFrame, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the document ids and lengths of all passages, sorted by ``doc_id``."""
    sizes = (
        passages.select("doc_id", col("length").cast("int")).orderBy("doc_id").toArrow()
    )
    doc_ids, lengths = (column.to_numpy() for column in sizes.columns)
    return doc_ids, lengths.astype(np.min_scalar_type(window))


def _plan(
    passages: DataFrame, spell: WordHasher, window: int, shard_tokens: int
) -> Iterator[tuple[int, ...]]:
    """Yield the placement of every passage piece, in the order it is assigned."""
    doc_ids, lengths = _get_passage_lengths(passages, window)
    windows = _OpenWindows(doc_ids, lengths, window)
    loads = np.maximum(lengths, _MIN_LOAD)
    n_shards = -(-int(loads.sum()) // shard_tokens)
    max_driver_tokens = min(shard_tokens, _MEMORY_TOKENS)
    fits_on_driver = loads.sum() <= max_driver_tokens
    corpus_index = (
        None
        if fits_on_driver
        else CorpusIndex(passages, doc_ids, loads, spell, n_shards)
    )

    def get_active_mask() -> np.ndarray:
        is_active = windows.left > 0
        is_active[[chain.seed for chain in windows.open]] = True
        return is_active

    while windows.left.any() and loads[get_active_mask()].sum() > max_driver_tokens:
        limit = np.count_nonzero(windows.left) // _PASSAGES_PER_SEED
        limit = min(max(int(limit), _MIN_SEEDS), _MAX_SEEDS)
        yield from windows.seed(limit)
        if not windows.left.any():
            return
        corpus_index.narrow(get_active_mask())
        seeds, depths = np.array(
            [(chain.seed, chain.depth) for chain in windows.open]
        ).T
        n_queries = corpus_index.capacity(depths)
        for candidates in corpus_index.neighbours(
            seeds[:n_queries], depths[:n_queries], windows.left > 0
        ):
            yield from windows.fill(candidates, limit)
    if not windows.left.any():
        return

    remaining = np.flatnonzero(get_active_mask())
    if corpus_index:
        local_index = corpus_index.part(remaining)
    else:
        local_index = Bm25Index(*spell(passages.toArrow().sort_by("doc_id")["ids"]))
    while windows.left[remaining].any():
        yield from windows.seed(1)
        scores = local_index.scores(np.searchsorted(remaining, windows.open[0].seed))
        yield from windows.fill(remaining[np.argsort(-scores, kind="stable")], 1)


def _split_documents(
    batches: Iterator[pa.RecordBatch],
    shared: Callable[[], WordwiseEncoder],
    window: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into full windows (with even sequence ids) and passages."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = shared()
    next_piece_id = TaskContext.get().partitionId() << 32
    for batch in slice_batches(batches, _SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets).astype(int) + 1
        n_pieces = -(-doc_tokens // window)
        row = lengths_to_sequence_ids(n_pieces)
        start = window * concat_ranges(0, n_pieces)
        length = np.minimum(window, doc_tokens[row] - start)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[row],
                "sequence_id": 2 * (next_piece_id + np.arange(len(row))),
                "offset": np.zeros(len(row), int),
                "ids": make_binary_array(ids, lengths_to_offsets(length)),
            }
        )
        next_piece_id += len(row)


def _apply_placements(
    passages: DataFrame, placements: Iterator[tuple[int, ...]], dtype: np.dtype
) -> DataFrame:
    """Write ``placements`` to scratch storage in batches, then slice the passages' token ids to match."""
    spark = passages.sparkSession
    folder = scratch_folder(spark, "places")
    batch_df = None
    while batch := list(islice(placements, _PLACEMENTS_PER_WRITE)):
        batch_df = spark.createDataFrame(
            pa.table(list(np.array(batch).T.copy()), _PLACEMENT_COLUMNS)
        )
        batch_df.write.parquet(folder, mode="append")
    if batch_df is None:
        return passages
    passage_tokens = passages.select("doc_id", "start", "doc_tokens", "ids")
    pieces = join_summary(
        passage_tokens, spark.read.schema(batch_df.schema).parquet(folder), ["doc_id"]
    )
    skipped = col("skipped")
    itemsize = dtype.itemsize
    ids = substring(
        "ids",
        (skipped * itemsize + 1).cast("int"),
        (col("length") * itemsize).cast("int"),
    )
    sliced = pieces.withColumns({"start": col("start") + skipped, "ids": ids})
    return sliced.select(*passages.columns)


def _upcast_token_ids(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1024):
            chunk = batch.slice(start, 1024)
            data, offsets = get_bytes_and_offsets(chunk["ids"])
            uint32_ids = make_binary_array(
                data.view(dtype).astype("<u4"), offsets // dtype.itemsize
            )
            yield chunk.drop_columns("ids").append_column("ids", uint32_ids)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = CONTEXT_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most ``window`` tokens.

    Each document is tokenized in full and terminated with ``end_id``; a null or empty text yields
    only ``end_id``. Every token belongs to exactly one piece. Score ties are broken by ascending
    ``doc_id``. Rows are deduplicated with :func:`~tickloom.llm.corpus.deduplicate_by_key`, other
    columns are ignored, and empty input returns no pieces. ``shard_tokens`` is the number of tokens
    indexed at a time; every seed searches all shards.

    Returns:
        One row per piece with ``doc_id``; ``start``, its token offset in the document; ``length``;
        ``doc_tokens``; ``sequence_id``, unique but not consecutive; ``offset`` in the sequence,
        contiguous from 0; and ``ids`` as little-endian unsigned 32-bit integers.
    """
    tokenizer = load_byte_level_tokenizer(tokenizer_path)
    dtype = token_id_dtype(tokenizer)
    get_token_lookup = broadcast_model(_Spelling.of(tokenizer))
    texts = select_texts_by_id(documents).withColumn("text", make_valid_utf8("text"))
    split_fn = partial(
        _split_documents,
        shared=broadcast_model(WordwiseEncoder(tokenizer)),
        window=window,
        end_id=end_id,
    )
    pieces = materialize(texts.mapInArrow(split_fn, _PIECE_SCHEMA))

    def hash_words(ids: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(ids)
        return get_token_lookup().words(data.view(dtype), offsets // dtype.itemsize)

    passages = pieces.filter(col("length") < window)
    packed = _apply_placements(
        passages, _plan(passages, hash_words, window, shard_tokens), dtype
    )
    full_windows = pieces.filter(col("length") == window)
    return full_windows.union(packed).mapInArrow(
        partial(_upcast_token_ids, dtype=dtype), _PIECE_SCHEMA
    )
