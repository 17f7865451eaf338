"""Test substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter
from contextlib import closing

import pytest
from pyspark.sql.functions import col

from tests.llm.support import collect_by_id, make_documents_df, prose, read_rows
from tickloom.llm.queries import repeated_passages
from tickloom.llm.repeats import remove_repeated_substrings
from tickloom.llm.suffix_index import SuffixIndex, sample_suffixes


def remove_repeats_brute_force(texts: list, length: int) -> list[tuple]:
    """Return the original byte count, removed spans and retained bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(t[start : start + length]) for start in range(len(t) - length + 1)]
        for t in texts
    ]
    counts = Counter(window_hash for hashes in hashes_by_doc for window_hash in hashes)
    results = []
    for text, hashes in zip(texts, hashes_by_doc):
        repeat_mask = bytearray(len(text))
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                repeat_mask[start : start + length] = b"x" * length
        retained = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append(
            (
                len(text),
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                retained,
            )
        )
    return results


def assert_matches_brute_force(spark, texts: list, length: int, **options) -> None:
    docs_df = make_documents_df(spark, texts)
    actual = collect_by_id(
        remove_repeated_substrings(docs_df.union(docs_df.limit(2)), length, **options)
    )
    for doc_id, expected in enumerate(remove_repeats_brute_force(texts, length)):
        assert (
            actual[doc_id].n_bytes,
            list(map(tuple, actual[doc_id].spans)),
            actual[doc_id].kept,
        ) == expected


@pytest.mark.parametrize("task_matches", [3, 2**14])
def test_boundaries_overlaps_and_periodic_texts(spark, task_matches):
    passage = prose(0, 300)
    long_text = prose(1, 60_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 400,
        "b" * 401,
        "c" * 50_000,
        "wörd " * 3000,
    ]
    texts += [passage[:399], passage[:399], passage[500:900], f"<{passage[500:900]}>"]
    texts += [passage[1000:1200], passage[1200:1400], passage[1000:1400]]
    texts += [
        long_text,
        long_text[70_000:140_000] + "!" + long_text[140_001:200_000],
        prose(2, 90) * 2,
    ]
    texts += ["é" + prose(3, 90) + "é", "©" + prose(3, 90) + "è", ("-" * 300 + "+") * 3]
    texts += [
        prose(n, 30) + prose(4, 70)[: 390 + n] + prose(-n, 30) for n in range(5, 25)
    ]
    assert_matches_brute_force(spark, texts, 400, task_matches=task_matches)


@pytest.mark.parametrize(
    ("length", "batches", "task_matches"), [(12, 1, 50), (60, 7, 8), (90, 2, 999)]
)
def test_random_repetitive_texts_match_brute_force(
    spark, length, batches, task_matches
):
    rng = random.Random(length)
    fragments = ["a", "b", "\x00", "a" * 30, "ab" * 20, "é" * 9, prose(5, 9)]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(60)]
    assert_matches_brute_force(
        spark, texts, length, batches=batches, task_matches=task_matches
    )


def test_frequent_short_passage_is_removed_only_when_context_matches(spark):
    rng = random.Random(0)
    passage = prose(0, 100)[:380]
    contexts = [prose(seed, 50) for seed in range(1, 40)]
    texts = [
        prose(-n, 40)
        + rng.choice(contexts)[-rng.randint(1, 60) :]
        + passage
        + rng.choice(contexts)[:n]
        for n in range(1, 60)
    ]
    assert_matches_brute_force(spark, texts + texts[:3], 400, batches=1, task_matches=5)


def test_index_merges_equal_size_levels_without_losing_matches(spark):
    docs_df = make_documents_df(spark, [prose(doc_id % 6, 200) for doc_id in range(7)])
    suffixes_df = sample_suffixes(
        docs_df.withColumn("batch", col("doc_id").cast("int")), 400
    )
    with closing(SuffixIndex(spark)) as index:
        match_dfs = [
            index.add(suffixes_df.filter(col("batch") == batch_id))
            for batch_id in range(7)
        ]
        assert index.level_sizes == [4, 2, 1]
    assert [{row.doc_id for row in df.collect()} for df in match_dfs] == [set()] * 6 + [
        {0, 6}
    ]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_query_matches_brute_force(spark, sample_corpus):
    rows = read_rows(sample_corpus, "documents")
    actual = collect_by_id(repeated_passages(spark, sample_corpus))
    for row, (size, spans, retained) in zip(
        rows, remove_repeats_brute_force([row["text"] for row in rows], 400)
    ):
        digest = hashlib.sha256(retained).hexdigest()
        assert actual[row["doc_id"]][1:] == (
            size,
            size - len(retained),
            len(spans),
            digest,
        )
