"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from each word's affixes, character n-grams and a lexicon. Learned transition
scores link adjacent words, and forward-backward computes each word's language marginals given the
whole text. Code-switched text is therefore labelled segment by segment, and its overall language
is that of most of its words.

Labels are only available per document, so training generates synthetic code-switched text by
concatenating word spans from different documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from tickloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
    find_runs,
)
from tickloom.llm.batches import map_texts
from tickloom.llm.characters import LETTER, Characters
from tickloom.llm.corpus import draw_stratified_sample

UNDETERMINED = "und"
MAX_DOCUMENTS = 4_000
MAX_BYTES = 2 * 2**20

_FEATURE_BITS = 17
_SIZES = (1, 2, 3)
# Minimum count and share of occurrences in one language for a word to be added to the lexicon.
_LEXICON_COUNT, _LEXICON_SHARE = 3, 0.8
_MEAN_RUN = 24
_BATCH_WORDS = 2048
_STEPS = 150
_RATE = 0.2
_LANE_LENGTH = 32
_RESULT_SCHEMA = "struct<lang:string,score:double,segments:array<struct<lang:string,start:long,end:long>>>"


def _compute_forward_messages(
    emissions: np.ndarray, is_start: np.ndarray, transition: np.ndarray
) -> np.ndarray:
    """Compute each word's unnormalized forward message from the preceding words in its text.

    The sequence is split into lanes that are processed in parallel. Each sweep passes every lane's
    last message to the next lane until convergence, matching the result of one sequential pass.
    """
    n_labels, n_words = emissions.shape
    padding = -n_words % _LANE_LENGTH
    emissions = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, -1, _LANE_LENGTH
    )
    emissions = np.ascontiguousarray(emissions.transpose(2, 0, 1))
    is_start = np.pad(is_start, (0, padding)).reshape(-1, _LANE_LENGTH).T
    messages = np.ones((_LANE_LENGTH + 1, *emissions.shape[1:]), emissions.dtype)
    while True:
        for step in range(_LANE_LENGTH):
            messages[step][:, is_start[step]] = 1
            belief = messages[step] * emissions[step]
            np.matmul(transition.T, belief / belief.sum(axis=0), out=messages[step + 1])
        boundary_messages = np.where(is_start[0, 1:], 1, messages[-1, :, :-1])
        if np.allclose(boundary_messages, messages[0, :, 1:], rtol=1e-5, atol=0):
            return messages[:-1].transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
        messages[0, :, 1:] = boundary_messages


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's label marginals and the expected transition counts.

    ``scores`` has shape (labels, words), and ``is_start`` marks the first word of each text.
    """
    emissions = np.exp(scores - scores.max(axis=0))
    transition = np.exp(transitions)
    forward = _compute_forward_messages(emissions, is_start, transition) * emissions
    is_end = np.roll(is_start, -1)
    backward = _compute_forward_messages(
        emissions[:, ::-1], is_end[::-1], transition.T
    )[:, ::-1]
    beliefs = forward * backward
    left = forward[:, :-1]
    right = (backward * emissions)[:, 1:]
    right = right * ~is_start[1:] / (transition.T @ left * right).sum(axis=0)
    return beliefs / beliefs.sum(axis=0), transition * (left @ right.T)


class _Words:
    """The words (runs of letters) in a batch of texts, dictionary-encoded by hash."""

    def __init__(self, texts: pa.Array):
        self.characters = Characters(texts)
        starts, stops = find_runs(self.characters.kinds == LETTER)
        # Skip runs that contain only combining marks, such as those following an emoji.
        has_letter = np.logical_or.reduceat(
            self.characters.map(str.isalpha, bool), starts
        )
        self.starts = starts[has_letter]
        self.stops = stops[has_letter]
        self.per_text = self.characters.per_text(self.starts)
        encoded = pa.array(
            self.characters.hash(self.starts, self.stops)
        ).dictionary_encode()
        self.distinct = encoded.dictionary.to_numpy()
        self.kind = encoded.indices.to_numpy()

    def features(self, lexicon_features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of distinct word ids and their lexicon, affix and n-gram features."""
        occurrences = np.empty(len(self.distinct), np.intp)
        occurrences[self.kind] = np.arange(len(self.kind))
        starts = self.starts[occurrences]
        stops = self.stops[occurrences]
        word_ids = [np.arange(len(starts), dtype=np.int32)]
        features = [lexicon_features.astype(np.int32)]
        for size in _SIZES:
            ngram_counts = np.maximum(stops - starts - size + 1, 0)
            eligible_ids = np.flatnonzero(ngram_counts)
            spans = (
                (eligible_ids, starts[eligible_ids]),
                (eligible_ids, stops[eligible_ids] - size),
                (
                    lengths_to_sequence_ids(ngram_counts),
                    concat_ranges(starts, ngram_counts),
                ),
            )
            for salt, (span_word_ids, span_starts) in enumerate(spans):
                hashes = self.characters.hash(
                    span_starts, span_starts + size, salt
                ) >> (64 - _FEATURE_BITS)
                word_ids.append(span_word_ids.astype(np.int32))
                features.append(hashes.astype(np.int32))
        return np.concatenate(word_ids), np.concatenate(features)


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF. ``lexicon`` holds sorted word hashes and ``entries`` their language indices."""

    languages: list[str]
    lexicon: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: _Words) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word and feature ids. Lexicon ids follow the hashed range."""
        positions = np.searchsorted(self.lexicon, words.distinct)
        in_lexicon = np.append(self.lexicon, np.uint64(0))[positions] == words.distinct
        return words.features(
            2**_FEATURE_BITS + in_lexicon * np.append(self.entries + 1, 0)[positions]
        )

    def scores(
        self, word_ids: np.ndarray, features: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Sum each word's feature weights into an array of shape (labels, ``n_words``)."""
        word_ids, features = word_ids.astype(np.intp), features.astype(np.intp)
        sums = [
            np.bincount(word_ids, weights.take(features), n_words)
            for weights in self.weights
        ]
        return np.array(sums, np.float32)

    def tag(self, texts: pa.Array) -> pa.Array:
        """Compute the :func:`identify_language` result for a batch of texts."""
        words = _Words(texts)
        unknown_label = len(self.languages)
        rows = (
            lengths_to_sequence_ids(words.per_text)
            if self.languages
            else np.empty(0, int)
        )
        shares = np.zeros((unknown_label + 1, len(texts)))
        labels = np.empty(0, int)
        is_start = np.diff(rows, prepend=-1) > 0
        if len(rows):
            scores = self.scores(*self.features(words), len(words.distinct))
            marginals, _ = forward_backward(
                scores.take(words.kind, axis=1), is_start, self.transitions
            )
            totals = np.add.reduceat(
                marginals, np.flatnonzero(is_start), axis=1, dtype=float
            )
            shares[:unknown_label, rows[is_start]], labels = totals / totals.sum(
                axis=0
            ), marginals.argmax(0)

        names = pa.array([*self.languages, UNDETERMINED])
        is_segment_start = is_start | (np.diff(labels, prepend=-1) != 0)
        first = np.flatnonzero(is_segment_start)
        last = np.flatnonzero(np.roll(is_segment_start, -1))
        text_offsets = words.characters.offsets[rows[first]]
        segments = pa.StructArray.from_arrays(
            [
                names.take(labels[first]),
                words.starts[first] - text_offsets,
                words.stops[last] - text_offsets,
            ],
            ["lang", "start", "end"],
        )
        segment_offsets = lengths_to_offsets(
            np.bincount(rows[first], minlength=len(texts))
        )
        top_labels = np.where(shares.any(axis=0), shares.argmax(axis=0), unknown_label)
        return pa.StructArray.from_arrays(
            [
                names.take(top_labels),
                shares.max(axis=0),
                pa.ListArray.from_arrays(segment_offsets, segments),
            ],
            ["lang", "score", "segments"],
        )


def _initialize_tagger(
    languages: list[str], words: _Words, labels: np.ndarray
) -> LanguageTagger:
    pairs, counts = np.unique(words.kind.astype(int) << 32 | labels, return_counts=True)
    word_ids, pair_labels = np.divmod(pairs, 2**32)
    in_lexicon = counts >= np.maximum(
        _LEXICON_COUNT, _LEXICON_SHARE * np.bincount(words.kind)[word_ids]
    )
    hashes = words.distinct[word_ids[in_lexicon]]
    order = np.argsort(hashes)
    n_labels = len(languages)
    weights = np.zeros((n_labels, 2**_FEATURE_BITS + n_labels + 1), np.float32)
    transitions = np.zeros((n_labels, n_labels), np.float32)
    return LanguageTagger(
        languages, hashes[order], pair_labels[in_lexicon][order], weights, transitions
    )


def _train(tagger: LanguageTagger, words: _Words, labels: np.ndarray) -> None:
    """Maximize the conditional likelihood of synthetic code-switched text with AdaGrad."""
    feature_word_ids, features = tagger.features(words)
    features = features[np.argsort(feature_word_ids, kind="stable")]
    sizes = np.bincount(feature_word_ids)
    offsets = lengths_to_offsets(sizes)
    rng = np.random.default_rng(0)
    by_label = np.argsort(labels, kind="stable")
    label_counts = np.bincount(labels)
    accumulators = [
        np.full_like(params, 1e-2) for params in (tagger.weights, tagger.transitions)
    ]
    for _ in range(_STEPS):
        lengths = rng.geometric(1 / _MEAN_RUN, _BATCH_WORDS // _MEAN_RUN)
        targets = rng.choice(np.flatnonzero(label_counts), len(lengths))
        positions = concat_ranges(rng.integers(label_counts[targets]), lengths)
        targets = np.repeat(targets, lengths)
        word_ids = words.kind[
            by_label[
                lengths_to_offsets(label_counts)[targets]
                + positions % label_counts[targets]
            ]
        ]
        rows, batch_features = (
            lengths_to_sequence_ids(sizes[word_ids]),
            features[concat_ranges(offsets[word_ids], sizes[word_ids])],
        )

        scores = tagger.scores(rows, batch_features, len(word_ids))
        is_start = np.arange(len(word_ids)) == 0
        marginals, expected_transitions = forward_backward(
            scores, is_start, tagger.transitions
        )
        one_hot = np.eye(len(marginals))[:, targets]
        n_features = tagger.weights.shape[1]
        gradients = (
            np.array(
                [
                    np.bincount(batch_features, error[rows], n_features)
                    for error in one_hot - marginals
                ]
            ),
            one_hot[:, :-1] @ one_hot[:, 1:].T - expected_transitions,
        )
        for params, accumulator, gradient in zip(
            (tagger.weights, tagger.transitions), accumulators, gradients
        ):
            accumulator += gradient**2
            params += _RATE * gradient / np.sqrt(accumulator)


def fit_language_tagger(
    documents: DataFrame, max_documents: int = MAX_DOCUMENTS, max_bytes: int = MAX_BYTES
) -> LanguageTagger:
    """Fit the CRF to ``text`` and ``lang``, using a sample keyed on ``doc_id``.

    The sample is balanced across languages and capped by ``max_documents`` and ``max_bytes``;
    allow about 100 kB per language. Other columns, and rows with a null in any of these three
    columns, are ignored.
    """
    labels_df = documents.selectExpr("doc_id", "lang AS label", "lang AS stratum")
    sample = draw_stratified_sample(documents, labels_df, max_documents, max_bytes)
    sample = sample.withColumn("text", make_valid_utf8("text")).toArrow()
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    words = _Words(sample["text"])
    labels = np.repeat(labels, words.per_text)
    tagger = _initialize_tagger(languages.tolist(), words, labels)
    if len(labels):
        _train(tagger, words, labels)
    return tagger


def identify_language(text: Column | str, tagger: LanguageTagger) -> Column:
    """Return a struct column with the language of the full text, based on the text alone.

    ``lang`` is the language with the highest expected share of words, with ties broken by name, and
    ``score`` is that share. ``segments`` lists each run of words in one ``lang``, from ``start`` to
    ``end`` in code points. A text that is null or has no letters gets ``und`` with score 0, as does
    every text if the tagger has no languages. Duplicate rows get identical results.
    """
    return map_texts(text, tagger.tag, _RESULT_SCHEMA)
