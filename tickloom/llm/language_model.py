"""Document scoring with a GRU language model trained on the corpus itself.

Spark computes exact word counts. The most frequent words form the vocabulary of a
:class:`~tickloom.llm.gru.Gru`. All others map to one out-of-vocabulary (OOV) token, whose
probability is split among them in proportion to their smoothed counts, so the model is a
distribution over the same words as the unigram model.

Training runs for one epoch, split into rounds. In each round, all tasks start from the same
parameters and train on their own partition, and the resulting parameters are averaged.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    when,
)

from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.batches import (
    make_binary_array,
    get_bytes_and_offsets,
    broadcast_model,
    slice_batches,
    split_words,
)
from tickloom.llm.corpus import deduplicate_by_key, text_or_empty, uniform
from tickloom.llm.gru import END_TOKEN, VOCABULARY_SIZE, Gru, initialize_parameters
from tickloom.operators.joins import salted_join
from tickloom.storage.scratch import materialize

SMOOTHING = 0.1
ROUNDS = 4
LEARNING_RATE = 0.02
# Broadcast the counts of up to this many frequent words; look up the rest with a join.
MAX_BROADCAST_WORDS = 2**18

_OOV_TOKEN = 1
# Longer words are never broadcast. If one occurs more than _CROWD times, salt the join for skew.
_MAX_WORD_BYTES, _CROWD = 64, 10_000
_SLICE_BYTES = 2**23
# Parameters are averaged in this many blocks, from at most this many tasks at a time.
_BLOCKS, _FAN_IN = 64, 1024
_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, tokens binary, n_tokens long, n_other long, n_known long, "
    "log_counts double, other_log_counts double, rare array<string>"
)
_PARAMETER_BLOCK_SCHEMA = "block long, task long, weight long, parameters binary"


@dataclass(frozen=True)
class _Vocabulary:
    """The broadcast ``words`` with their training ``counts`` and their ``tokens``."""

    words: pa.Array
    counts: np.ndarray
    tokens: np.ndarray
    n_documents: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts per batch slice. The empty string marks the end of a document."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, rows = split_words(batch["text"])
        end_markers = pa.array([""] * len(batch), words.type)
        encoded = pa.concat_arrays([words, end_markers]).dictionary_encode()
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        codes = encoded.indices.to_numpy()
        total_counts = np.bincount(codes)
        train_counts = np.bincount(
            codes[np.concatenate([is_train[rows], is_train])],
            minlength=len(total_counts),
        )
        yield pa.record_batch(
            {"word": encoded.dictionary, "trained": train_counts, "seen": total_counts}
        )


def _is_long_word() -> Column:
    return octet_length("word") > _MAX_WORD_BYTES


def _is_frequent_word(counts: DataFrame, column: str, limit: int) -> Column:
    """Build a predicate matching at most ``limit`` top words, using a small log-scale histogram."""
    bucket = F.ceil(8 * log2(col(column) + 1))
    for bucket_id, n_words in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= n_words
        if limit < 0:
            return bucket > bucket_id
    return lit(True)


def _build_vocabulary(
    counts: DataFrame, n_documents: int, broadcast_words: int
) -> _Vocabulary:
    short_words = counts.filter(~_is_long_word() & (col("word") != ""))
    in_model = _is_frequent_word(short_words, "trained", VOCABULARY_SIZE - 2) & (
        col("trained") > 0
    )
    is_broadcast = in_model | _is_frequent_word(short_words, "seen", broadcast_words)
    top_words = (
        short_words.filter(is_broadcast)
        .select("word", "trained", in_model.alias("learned"))
        .toArrow()
    )
    top_words = top_words.sort_by([("trained", "descending"), ("word", "ascending")])
    tokens = np.where(
        top_words["learned"].to_numpy(), 2 + np.arange(len(top_words)), _OOV_TOKEN
    )
    words = top_words["word"].combine_chunks()
    return _Vocabulary(
        words, top_words["trained"].to_numpy(), tokens.astype(np.uint16), n_documents
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch],
    shared: Callable[[], _Vocabulary],
    smoothing: float,
) -> Iterator[pa.RecordBatch]:
    """Yield tokens and count statistics per document, treating ``rare`` words as unseen until the join."""
    vocabulary = shared()
    counts = np.append(vocabulary.counts, 0)
    tokens = np.append(vocabulary.tokens, np.uint16(_OOV_TOKEN))
    log_counts = np.log10(counts + smoothing)
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, rows = split_words(batch["text"])
        word_ids = pc.index_in(words, vocabulary.words).fill_null(-1).to_numpy()
        is_oov = tokens[word_ids] == _OOV_TOKEN
        is_rare = word_ids < 0
        sum_by_row = partial(np.bincount, minlength=len(batch))
        n_words = sum_by_row(rows)
        terminated_tokens = np.insert(tokens[word_ids], np.cumsum(n_words), END_TOKEN)
        rare_offsets = lengths_to_offsets(sum_by_row(rows[is_rare]))
        end_log_count = log10(vocabulary.n_documents + smoothing)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "tokens": make_binary_array(
                    terminated_tokens, lengths_to_offsets(n_words + 1)
                ),
                "n_tokens": n_words + 1,
                "n_other": sum_by_row(rows[is_oov]),
                "n_known": sum_by_row(rows[counts[word_ids] > 0])
                + (vocabulary.n_documents > 0),
                "log_counts": sum_by_row(rows, log_counts[word_ids]) + end_log_count,
                "other_log_counts": sum_by_row(
                    rows[is_oov], log_counts[word_ids[is_oov]]
                ).astype(float),
                "rare": pa.ListArray.from_arrays(rare_offsets, words.filter(is_rare)),
            }
        )


def _unpack_tokens(documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(documents)
    return data.view(np.uint16), np.diff(offsets) // 2


def _train_partition(
    batches: Iterator[pa.RecordBatch], shared: Callable[[], np.ndarray], rate: float
) -> Iterator[pa.RecordBatch]:
    network, n_tokens = Gru(shared().copy()), 0
    for batch in batches:
        tokens, _ = _unpack_tokens(batch["tokens"])
        network.train(tokens, rate)
        n_tokens += len(tokens)
    if n_tokens:
        metadata = {"task": TaskContext.get().partitionId(), "weight": n_tokens}
        blocks = enumerate(np.array_split(network.parameters, _BLOCKS))
        rows = [
            {"block": i, **metadata, "parameters": block.tobytes()}
            for i, block in blocks
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _average_parameters(rows: pa.Table) -> pa.Table:
    blocks = (
        get_bytes_and_offsets(rows["parameters"])[0]
        .view(np.float32)
        .reshape(len(rows), -1)
    )
    weights = rows["weight"].to_numpy()
    mean = np.average(blocks, axis=0, weights=weights).astype(np.float32)
    merged = {"weight": weights.sum(), "parameters": mean.tobytes()}
    return pa.Table.from_pylist([rows.slice(0, 1).to_pylist()[0] | merged])


def _train(
    documents: DataFrame, parameters: np.ndarray, rounds: int, rate: float
) -> np.ndarray:
    """Train in rounds, doubling the number of documents and decaying the learning rate each time."""
    assigned_round = floor(log2(1 + uniform("doc_id") * (2**rounds - 1)))
    for round_index in range(rounds):
        round_df = documents.filter(assigned_round == round_index).select("tokens")
        train_fn = partial(
            _train_partition,
            shared=broadcast_model(parameters),
            rate=rate * 0.7**round_index,
        )
        results = round_df.mapInArrow(train_fn, _PARAMETER_BLOCK_SCHEMA)
        n_tasks = round_df.rdd.getNumPartitions()
        while n_tasks > 1:
            n_tasks = ceil(n_tasks / _FAN_IN)
            groups = results.withColumn("task", col("task") % n_tasks).groupBy(
                "block", "task"
            )
            results = groups.applyInArrow(_average_parameters, _PARAMETER_BLOCK_SCHEMA)
        if blocks := sorted(results.collect()):
            parameters = np.frombuffer(
                b"".join(row.parameters for row in blocks), np.float32
            )
    return parameters


def _neural_network_score(parameters: np.ndarray) -> Column:
    get_parameters = broadcast_model(parameters)

    def score(documents: pa.Array) -> pa.Array:
        return pa.array(
            Gru(get_parameters()).log_likelihoods(*_unpack_tokens(documents))
            / np.log(10)
        )

    return arrow_udf(score, "double")("tokens")


def _sum_rare_word_scores(
    encoded: DataFrame, counts: DataFrame, smoothing: float
) -> DataFrame:
    """Sum each document's score corrections for words that are too rare or long to broadcast."""
    rare_words = encoded.select("doc_id", explode("rare").alias("word"))
    counts = counts.withColumn("load", when(_is_long_word(), col("seen")).otherwise(1))
    if counts.filter(col("seen") > _CROWD).filter(_is_long_word()).isEmpty():
        joined = rare_words.join(counts, "word")
    else:
        joined = salted_join(rare_words, counts, ["word"], counted_by="load")
    known_words = joined.filter("trained > 0")
    correction = F.sum(F.log10(1 + col("trained") / smoothing))
    return known_words.groupBy("doc_id").agg(
        count("*").alias("rare_known"), correction.alias("rare_gain")
    )


def score_documents(
    documents: DataFrame,
    held_out: Column,
    smoothing: float = SMOOTHING,
    rounds: int = ROUNDS,
    learning_rate: float = LEARNING_RATE,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score every document's full text.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. A null or
    blank text has only the end token. Rows are deduplicated with
    :func:`~tickloom.llm.corpus.deduplicate_by_key`, a null ``held_out`` is treated as false, and
    other columns are ignored. Without training documents, every token is unknown and the base score
    is 0. Empty input returns no rows.

    Returns:
        One row per ``doc_id`` with ``held_out``; ``n_tokens``; ``n_known``, the number of tokens
        seen in training; ``train_tokens``; and the text's log10 probability under the additively
        smoothed unigram model (``base_score``) and the GRU model (``score``).
    """
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), is_held_out
    )
    texts = deduplicate_by_key(texts)
    counts = texts.mapInArrow(
        _count_words, "word string, trained long, seen long"
    ).groupBy("word")
    counts = materialize(
        counts.agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))
    )
    train_tokens, n_distinct, n_documents = counts.selectExpr(
        "coalesce(sum(trained), 0)",
        "count_if(trained > 0)",
        "coalesce(sum(trained) FILTER (WHERE word = ''), 0)",
    ).first()
    vocabulary = _build_vocabulary(counts, n_documents, broadcast_words)
    encode = partial(
        _encode_documents, shared=broadcast_model(vocabulary), smoothing=smoothing
    )
    encoded = materialize(texts.mapInArrow(encode, _ENCODED_SCHEMA))

    total_mass = train_tokens + smoothing * (n_distinct + 1)
    masses = np.zeros(VOCABULARY_SIZE)
    masses[vocabulary.tokens] = vocabulary.counts + smoothing
    masses[[END_TOKEN, _OOV_TOKEN]] = n_documents + smoothing, 0
    masses[_OOV_TOKEN] = max(total_mass - masses.sum(), smoothing)
    train_df = encoded.filter(~col("held_out"))
    parameters = _train(train_df, initialize_parameters(masses), rounds, learning_rate)

    scored = encoded.withColumn("network", _neural_network_score(parameters)).drop(
        "tokens", "rare"
    )
    scored = scored.join(
        _sum_rare_word_scores(encoded, counts, smoothing), "doc_id", "left"
    ).fillna(0)
    correction = col("rare_gain")
    oov_log_prob = (
        col("other_log_counts")
        + correction
        - col("n_other") * log10(masses[_OOV_TOKEN])
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + col("rare_known")).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") + correction - col("n_tokens") * log10(total_mass)).alias(
            "base_score"
        ),
        (col("network") + oov_log_prob).alias("score"),
    )
