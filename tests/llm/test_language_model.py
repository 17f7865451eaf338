"""Tests for the GRU language model: gradients, probabilities and the exact unigram base score."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import collect_by_id, make_documents_df, prose, read_rows
from tickloom.llm.gru import END_TOKEN, VOCABULARY_SIZE, Gru, initialize_parameters
from tickloom.llm.language_model import score_documents
from tickloom.llm.queries import document_likelihoods


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    parameters = initialize_parameters(rng.random(VOCABULARY_SIZE))
    return Gru(parameters + rng.normal(0, 0.3, len(parameters)))


def assert_exact_counts(actual: dict, texts: dict, is_held_out) -> None:
    tokens = {
        key: [*(text or "").encode().lower().split(), None]
        for key, text in texts.items()
    }
    counts = Counter(
        token for key in tokens if not is_held_out(key) for token in tokens[key]
    )
    normalizer = counts.total() + 0.1 * (len(counts) + 1)
    assert actual.keys() == texts.keys()
    for key, doc_tokens in tokens.items():
        base_score = math.fsum(
            math.log10((counts[token] + 0.1) / normalizer) for token in doc_tokens
        )
        n_in_vocab = sum(token in counts for token in doc_tokens)
        expected = (
            is_held_out(key),
            len(doc_tokens),
            n_in_vocab,
            counts.total(),
            pytest.approx(base_score, rel=1e-9),
        )
        assert actual[key][1:6] == expected
        assert -math.inf < actual[key].score < 0


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs, targets = rng.choice([END_TOKEN, 5, 70, 4000], (2, 6, 3))
    state = rng.normal(size=network.initial_state(3).shape)
    _, gradient, _ = network.loss(inputs, targets, state)
    for direction in rng.normal(0, 1e-6, (5, len(gradient))):
        losses = [
            Gru(network.parameters + sign * direction).loss(inputs, targets, state)[0]
            for sign in (1, -1)
        ]
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            gradient @ direction, rel=1e-5
        )


def test_factored_softmax_sums_to_one(network):
    inputs = np.array([[7]])
    state = network.initial_state(1)
    losses = [
        network.loss(inputs, np.array([[token]]), state)[0]
        for token in range(VOCABULARY_SIZE)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_hidden_state_resets_only_at_document_boundaries(network):
    rng = np.random.default_rng(2)
    texts = [
        np.append(rng.integers(1, VOCABULARY_SIZE, size), END_TOKEN)
        for size in (3, 0, 9000, 2500, 3)
    ]
    scores = network.log_likelihoods(
        np.concatenate(texts), np.array([len(text) for text in texts])
    )
    for text, score in zip(texts, scores):
        single_window_args = (
            np.roll(text, 1)[:, None],
            text[:, None],
            network.initial_state(1),
        )
        assert score == pytest.approx(-len(text) * network.loss(*single_window_args)[0])


@pytest.mark.parametrize("broadcast_words", [0, 10**6])
def test_counts_are_exact_with_and_without_broadcast(spark, broadcast_words):
    texts = [
        None,
        "",
        " \x0b",
        "É é A a b",
        "w" * 500 + " a",
        "w" * 500,
        "only held out",
    ]
    texts += [prose(0, 30_000), prose(1, 40), prose(0, 9000)]
    texts += [("crowd" * 20 + " ") * 20_000] * (not broadcast_words)
    docs_df = make_documents_df(spark, texts, tasks=40)
    is_held_out = col("doc_id") % 3 == 0
    scored_df = score_documents(
        docs_df.union(docs_df), is_held_out, broadcast_words=broadcast_words
    )
    assert_exact_counts(
        collect_by_id(scored_df), dict(enumerate(texts)), lambda key: key % 3 == 0
    )


def test_untrained_network_matches_unigram_model(spark):
    docs_df = make_documents_df(spark, [prose(i % 9, 900) for i in range(12)])
    for row in score_documents(docs_df, col("doc_id") == 5, rounds=0).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_model_learns_word_order(spark):
    words = prose(3, 30).split()
    docs_df = make_documents_df(
        spark, [" ".join(words[::-1]), *[" ".join(words)] * 600]
    )
    actual = collect_by_id(score_documents(docs_df, col("doc_id") < 2))
    assert actual[0].base_score == pytest.approx(actual[1].base_score)
    assert actual[0].score < actual[0].base_score < 2 * actual[1].score


def test_all_tokens_are_out_of_vocabulary_without_training_documents(spark):
    actual = collect_by_id(
        score_documents(make_documents_df(spark, ["a b", None]), lit(True))
    )
    assert_exact_counts(actual, {0: "a b", 1: None}, lambda _: True)


def test_query_outperforms_base_model_on_held_out_documents(spark, sample_corpus):
    actual = collect_by_id(document_likelihoods(spark, sample_corpus))
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_corpus, "documents")
    }
    assert_exact_counts(
        actual, texts, lambda key: zlib.crc32(str(key).encode()) % 10 == 0
    )
    assert (
        np.mean([row.score > row.base_score for row in actual.values() if row.held_out])
        > 0.9
    )
