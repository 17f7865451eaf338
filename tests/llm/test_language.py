"""Tests for the CRF language tagger against brute force and on held-out and code-switched text."""

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import collect_by_id, make_documents_df, prose, read_rows
from tickloom.llm.corpus import draw_stratified_sample
from tickloom.llm.language import (
    fit_language_tagger,
    forward_backward,
    identify_language,
)
from tickloom.llm.queries import document_languages

ALPHABETS = {"north": "aeiklmnst", "south": "aeioubdrs", "east": "абвгдеклм"}


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (n, prose(n, 80, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 20)
    ]
    rows += [(100, None, "ghost"), (101, "no label", None), rows[0]]
    return fit_language_tagger(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


def tag(spark, tagger, texts):
    tagged_df = make_documents_df(spark, texts).withColumn(
        "found", identify_language("text", tagger)
    )
    return [row.found for row in tagged_df.orderBy("doc_id").collect()]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 7))
    transitions = rng.normal(size=(3, 3))
    is_start = np.isin(np.arange(7), [0, 4, 5])
    marginals = np.zeros((3, 7))
    pair_counts = np.zeros((3, 3))
    for path in map(np.array, itertools.product(range(3), repeat=7)):
        label_pairs = (path[:-1][~is_start[1:]], path[1:][~is_start[1:]])
        weight = np.exp(scores[path, range(7)].sum() + transitions[label_pairs].sum())
        marginals[path, range(7)] += weight
        np.add.at(pair_counts, label_pairs, weight)
    normalizer = marginals[:, 0].sum()
    for actual, expected in zip(
        forward_backward(scores, is_start, transitions), (marginals, pair_counts)
    ):
        np.testing.assert_allclose(actual, expected / normalizer)


def test_evidence_propagates_across_entire_sequence():
    scores = np.zeros((2, 500))
    scores[0, 0] = 20
    marginals, _ = forward_backward(scores, np.arange(500) == 0, 8 * np.eye(2))
    np.testing.assert_allclose(
        marginals[0], 0.5 + 0.5 * np.tanh(4) ** np.arange(500), rtol=1e-4
    )


def test_code_switched_text_is_labelled_per_segment(spark, tagger):
    segments = {"north": 20, "east": 10, "south": 60}
    segments = {
        lang: prose("new", n_words, ALPHABETS[lang])
        for lang, n_words in segments.items()
    }
    text = "😀 " + ". ".join(segments.values())
    (prediction,) = tag(spark, tagger, [text])
    assert {
        seg.lang: text[seg.start : seg.end] for seg in prediction.segments
    } == segments
    assert (prediction.lang, prediction.score) == (
        "south",
        pytest.approx(60 / 90, abs=0.02),
    )


def test_long_text_is_not_truncated(spark, tagger):
    text = (
        prose(1, 50_000, ALPHABETS["north"])
        + " "
        + prose(2, 150_000, ALPHABETS["south"])
    )
    assert tag(spark, tagger, [text])[0][:2] == ("south", pytest.approx(0.75, abs=0.01))


def test_texts_without_letters_are_undetermined(spark, tagger):
    predictions = tag(spark, tagger, [None, "", "12 + 3!", "❤️", "語"])
    assert [tuple(row) for row in predictions[:4]] == [("und", 0, [])] * 4
    assert predictions[4].lang in ALPHABETS


def test_tagger_without_training_labels_returns_undetermined(spark):
    unlabelled_df = make_documents_df(spark, ["a"]).withColumn(
        "lang", lit(None).cast("string")
    )
    untrained_tagger = fit_language_tagger(unlabelled_df)
    assert tuple(tag(spark, untrained_tagger, ["words"])[0]) == ("und", 0, [])


def test_stratified_sample_respects_limits_and_includes_rare_labels(spark):
    docs_df = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', 100) AS text")
    labels_df = docs_df.selectExpr(
        "doc_id", "doc_id < 5 AS label", "doc_id < 5 AS stratum"
    )
    assert draw_stratified_sample(docs_df, labels_df, 40, 10**6).count() == 40
    byte_limited_sample = draw_stratified_sample(
        docs_df, labels_df, 1000, 4000
    ).collect()
    assert (
        len(byte_limited_sample),
        sum(row.label for row in byte_limited_sample),
    ) == (40, 5)


def test_query_is_accurate_on_held_out_documents(spark, sample_corpus):
    predictions = collect_by_id(document_languages(spark, sample_corpus))
    is_correct = []
    for row in read_rows(sample_corpus, "documents"):
        result = predictions[row["doc_id"]]
        assert result.held_out == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= result.score <= 1
        is_correct += [result.lang_pred == row["lang"]] * result.held_out
    assert np.mean(is_correct) > 0.97
