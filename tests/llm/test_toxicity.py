"""Test the classifier chain on held-out documents. Insults and threats are made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.support import make_documents_df, prose, with_clashing_columns
from tickloom.llm.corpus import assign_fold, read_corpus_table
from tickloom.llm.toxicity import (
    category_probabilities,
    drop_toxic,
    fit_classifier_chain,
)

CATEGORIES = ["insult", "threat", "toxic"]
SCHEMA = "doc_id long, text string, insult int, threat int, toxic int"
WORDS = prose("harmless", 300).split()


def example(number: int) -> tuple:
    rng = random.Random(number)
    insult = int(rng.random() < 0.2)
    threat = int(rng.random() < 0.1)
    words = rng.choices(WORDS, k=rng.randint(10, 150))
    words += (
        rng.choices(["zorblat", "quixnag"], k=2 * insult) + ["wreckyz"] * 2 * threat
    )
    return (
        number,
        " ".join(rng.sample(words, len(words))),
        insult,
        threat,
        insult | threat,
    )


def fit(train_df, categories):
    return fit_classifier_chain(train_df, train_df, categories)


@pytest.fixture(scope="module")
def chain(spark):
    rows = [
        *map(example, range(600)),
        example(0),
        (700, None, None, 0, 0),
        (701, "x", 1, 1, None),
    ]
    train_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    return fit(train_df, CATEGORIES)


def test_predicts_every_category_on_unseen_documents(spark, chain):
    test_df = spark.createDataFrame(list(map(example, range(1000, 1300))), SCHEMA)
    predictions = test_df.withColumn(
        "found", category_probabilities("text", chain)
    ).collect()
    for category in CATEGORIES:
        assert (
            np.mean(
                [round(row.found[category]) == row[category] for row in predictions]
            )
            > 0.99
        )


def test_upstream_classifiers_compensate_for_missing_labels(spark):
    rows = [
        (*row[:-1], None) if "quixnag" in row[1] else row
        for row in map(example, range(900))
    ]
    train_df = spark.createDataFrame(rows, SCHEMA)
    test_df = make_documents_df(spark, ["quixnag quixnag"])
    standalone, chained = (
        test_df.select(
            category_probabilities("text", fit(train_df, categories))
        ).first()[0]
        for categories in (["toxic"], CATEGORIES)
    )
    assert chained.insult > 0.9 and chained.toxic > 5 * standalone.toxic


def test_overfit_upstream_classifier_gets_low_weight(spark):
    rng = random.Random(0)
    random_labels = [rng.randrange(2) for _ in range(150)]
    rows = [
        (n, prose(n % 150, 40), random_labels[n % 150], 0, random_labels[n % 150])
        for n in range(900)
    ]
    chain = fit(spark.createDataFrame(rows, SCHEMA), ["insult", "toxic"])
    assert chain.links["toxic"].chain_weights[0] < 1


def test_only_toxic_rows_are_dropped(spark, chain):
    benign_text = " ".join(WORDS * 400)
    docs_df = make_documents_df(
        spark,
        [None, "", benign_text, "ZORBLAT, zorblat!", benign_text + " zorblat" * 3000],
    )
    filtered_df = drop_toxic(docs_df.union(docs_df), chain, "toxic")
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.filter("doc_id < 3").collect() * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", 0, 0, 0)]])
def test_no_rows_are_dropped_without_toxic_training_examples(spark, rows):
    chain = fit(spark.createDataFrame(rows, SCHEMA), CATEGORIES)
    assert (
        drop_toxic(make_documents_df(spark, ["zorblat", None]), chain, "toxic").count()
        == 2
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_corpus):
    labels_df = read_corpus_table(spark, sample_corpus, "labels")
    docs_df = read_corpus_table(spark, sample_corpus, "documents").join(
        labels_df, "doc_id"
    )
    docs_df = docs_df.withColumn("junk", 1 - col("quality"))
    is_held_out = assign_fold("doc_id", 4) == 0
    chain = fit(docs_df.filter(~is_held_out), ["junk", "toxic"])
    is_correct = F.round(category_probabilities("text", chain)["toxic"]) == col("toxic")
    recall_by_label = dict(
        docs_df.filter(is_held_out)
        .groupBy("toxic")
        .agg(avg(is_correct.cast("int")))
        .collect()
    )
    assert recall_by_label[0] > 0.98 and recall_by_label[1] > 0.5
