"""Multi-label toxicity classification with a chain of linear classifiers.

Each classifier is a sparse logistic regression on a text's hashed words and word stems, plus the
probabilities from earlier classifiers in the chain. Training uses out-of-fold probabilities:
in-sample ones would be more accurate than those seen at inference and would get too much weight.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    element_at,
    lit,
    pmod,
    xxhash64,
)

from tickloom.llm.arrays import lengths_to_offsets, lengths_to_sequence_ids, find_runs
from tickloom.llm.batches import map_texts
from tickloom.llm.characters import Characters
from tickloom.llm.corpus import draw_stratified_sample

THRESHOLD = 0.5
FOLDS = 3
MAX_DOCUMENTS = 20_000
MAX_BYTES = 24 * 2**20

_FEATURE_BITS = 22
_STEM_LENGTHS = (4, 6)
# Maximum features per classifier, and the minimum lift (positive vs. negative rate) to qualify.
_MAX_FEATURES, _MIN_LIFT = 4096, 3.0
# L1 penalty on the text weights and L2 penalty on the chain weights.
_SPARSITY, _RIDGE = 0.1, 0.002
_ITERATIONS = 300


@dataclass(frozen=True)
class _Features:
    """A sparse feature matrix. Text ``i`` has ``sizes[i]`` entries in ``columns`` and ``values``."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Features":
        """Hash letter, digit and symbol tokens and their stems, weighted by damped term frequency."""
        characters = Characters(texts)
        starts, stops = find_runs(characters.kinds)
        n_tokens = characters.per_text(starts)
        rows = lengths_to_sequence_ids(n_tokens).astype(np.uint64) << _FEATURE_BITS
        keys = [rows | characters.hash(starts, stops) >> (64 - _FEATURE_BITS)]
        for length in _STEM_LENGTHS:
            eligible = np.flatnonzero(stops - starts >= length)
            stems = characters.hash(
                starts[eligible], starts[eligible] + length, salt=length
            )
            keys.append(rows[eligible] | stems >> (64 - _FEATURE_BITS))
        keys, counts = np.unique(
            np.concatenate(keys).view(np.int64), return_counts=True
        )
        rows = keys >> _FEATURE_BITS
        columns = keys & (2**_FEATURE_BITS - 1)
        values = np.sqrt(counts / (1 + n_tokens / 100)[rows], dtype=np.float32)
        return cls(
            np.bincount(rows, minlength=len(texts)), columns.astype(np.int32), values
        )

    def restricted(
        self, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the submatrix for the sorted ``columns`` as (rows, indices into columns, values)."""
        is_selected = np.zeros(2**_FEATURE_BITS, bool)
        is_selected[columns] = True
        entries = np.flatnonzero(is_selected[self.columns])
        rows = np.searchsorted(np.cumsum(self.sizes), entries, "right")
        return (
            rows,
            np.searchsorted(columns, self.columns[entries]),
            self.values[entries],
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's model: weights for text ``columns`` and earlier classifiers, plus a bias."""

    columns: np.ndarray
    text_weights: np.ndarray
    chain_weights: np.ndarray
    bias: float

    def predict(self, features: _Features, chain_probs: np.ndarray) -> np.ndarray:
        """Return the probability of the category for each text."""
        rows, col_indices, values = features.restricted(self.columns)
        text_logits = np.bincount(
            rows, values * self.text_weights[col_indices], len(chain_probs)
        )
        return _sigmoid(text_logits + chain_probs @ self.chain_weights + self.bias)


def _select_features(
    features: _Features, positive: np.ndarray, negative: np.ndarray
) -> np.ndarray:
    """Return the sorted indices of the features most predictive of the positive class."""
    columns, pos_counts = np.unique(
        features.columns[positive.repeat(features.sizes)], return_counts=True
    )
    neg_columns = np.sort(features.columns[negative.repeat(features.sizes)])
    neg_counts = np.searchsorted(neg_columns, columns, "right") - np.searchsorted(
        neg_columns, columns
    )
    class_ratio = (features.sizes[negative].sum() + 1) / (
        features.sizes[positive].sum() + 1
    )
    lift = class_ratio * pos_counts / (neg_counts + 1)
    scores = np.where(
        (lift >= _MIN_LIFT) & (pos_counts > 1), pos_counts * np.log(lift), 0
    )
    top_indices = np.argsort(-scores, kind="stable")[:_MAX_FEATURES]
    return np.sort(columns[top_indices[scores[top_indices] > 0]])


def _fit_category_classifier(
    features: _Features, chain_probs: np.ndarray, labels: np.ndarray
) -> CategoryClassifier:
    """Fit a logistic regression on the non-NaN labels using projected Adam.

    Weights are regularized and non-negative, so neither benign words nor another category can
    cancel out a toxic term.
    """
    is_labeled = ~np.isnan(labels)
    columns = _select_features(features, labels == 1, labels == 0)
    rows, col_indices, values = features.restricted(columns)
    dense = np.column_stack([chain_probs, np.ones(len(labels))])
    targets = labels == 1
    weights, momentum, variance = np.zeros((3, len(columns) + dense.shape[1]))
    text_weights = weights[: len(columns)]
    dense_weights = weights[len(columns) :]
    dense_weights[-1] = np.log((targets.sum() + 0.01) / ((labels == 0).sum() + 1))
    for step in range(1, _ITERATIONS + 1):
        logits = (
            np.bincount(rows, values * text_weights[col_indices], len(labels))
            + dense @ dense_weights
        )
        errors = is_labeled * (_sigmoid(logits) - targets)
        text_gradient = (
            np.bincount(col_indices, values * errors[rows], len(columns)) + _SPARSITY
        )
        gradient = np.concatenate(
            [text_gradient, errors @ dense + _RIDGE * np.append(dense_weights[:-1], 0)]
        )
        momentum += max(0.1, 1 / step) * (gradient - momentum)
        variance += max(0.05, 1 / step) * (gradient**2 - variance)
        weights -= 0.3 * (1 - step / _ITERATIONS) * momentum / np.sqrt(variance + 1e-2)
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return CategoryClassifier(
        columns[text_weights > 0],
        text_weights[text_weights > 0],
        dense_weights[:-1],
        dense_weights[-1],
    )


@dataclass(frozen=True)
class ClassifierChain:
    """One fitted classifier per category, in prediction order."""

    links: dict[str, CategoryClassifier]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct array of category probabilities for a batch of texts."""
        features = _Features.of(texts)
        probs = np.empty((len(texts), 0))
        for classifier in self.links.values():
            probs = np.column_stack([probs, classifier.predict(features, probs)])
        return pa.StructArray.from_arrays(list(probs.T.copy()), list(self.links))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = _Features.of(texts)
    entries = pa.StructArray.from_arrays(
        [features.columns, features.values], ["column", "value"]
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(features.sizes), entries)


def fit_classifier_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = FOLDS,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> ClassifierChain:
    """Fit a classifier chain to ``labels``: a ``doc_id`` and one 0/1/null column per category.

    The training sample is capped by ``max_documents`` and ``max_bytes`` and is class-balanced on
    the last category where there are enough examples. A null label excludes the row for that
    category only, and a category without positive examples is never predicted. Duplicate texts
    share a fold to prevent leakage. Null texts and other columns are ignored.
    """
    label = array(*(col(category).cast("double") for category in categories))
    stratum = coalesce(element_at(label, -1), lit(-1))
    labels = labels.select("doc_id", label.alias("label"), stratum.alias("stratum"))
    labels = labels.filter(array_max("label").isNotNull())
    sample = (
        draw_stratified_sample(documents, labels, max_documents, max_bytes)
        .select(
            "label",
            pmod(xxhash64("text"), lit(folds)).alias("fold"),
            map_texts(
                "text", _extract_feature_lists, "array<struct<column:int,value:float>>"
            ).alias("cells"),
        )
        .toArrow()
    )
    columns, values = (
        field.to_numpy() for field in pc.list_flatten(sample["cells"]).flatten()
    )
    features = _Features(
        pc.list_value_length(sample["cells"]).to_numpy(), columns, values
    )
    label_matrix = (
        pc.list_flatten(sample["label"]).to_numpy().reshape(-1, len(categories)).T
    )

    classifiers = {}
    chain_probs = np.empty((len(sample), 0))
    fold_ids = sample["fold"].to_numpy()
    for category, targets in zip(categories, label_matrix):
        classifiers[category] = _fit_category_classifier(features, chain_probs, targets)
        if len(classifiers) < len(categories):
            oof_probs = np.empty(len(sample))
            for held_out in (fold_ids == fold for fold in range(folds)):
                classifier = _fit_category_classifier(
                    features, chain_probs, np.where(held_out, np.nan, targets)
                )
                oof_probs[held_out] = classifier.predict(features, chain_probs)[
                    held_out
                ]
            chain_probs = np.column_stack([chain_probs, oof_probs])
    return ClassifierChain(classifiers)


def category_probabilities(text: Column | str, chain: ClassifierChain) -> Column:
    """Return a struct column of category probabilities computed from the full text.

    Term counts are length-normalized, so length alone does not raise a probability. A null text is
    treated as empty and gets the chain's base rates. Results are deterministic and do not depend on
    other columns.
    """
    fields = ",".join(f"`{category}`:double" for category in chain.links)
    return map_texts(text, chain.predict, f"struct<{fields}>")


def drop_toxic(
    documents: DataFrame,
    chain: ClassifierChain,
    category: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` scores below ``threshold`` for ``category``.

    Rows exactly at the threshold are dropped. Empty input returns an empty DataFrame.
    """
    return documents.filter(category_probabilities("text", chain)[category] < threshold)
