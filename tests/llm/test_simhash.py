"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from tests.llm.support import collect_by_id, make_documents_df, prose, read_rows
from tickloom.llm.components import connected_components
from tickloom.llm.queries import near_duplicates
from tickloom.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def links(fingerprints: dict, max_distance: int = 2) -> set:
    pairs = itertools.combinations(sorted(fingerprints), 2)
    return {
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    }


def compute_reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    ("distance", "segment_bits", "tile_rows"),
    [(2, 2, 512), (2, 8, 16), (0, 2, 1), (3, 16, 64)],
)
def test_similar_pairs_match_brute_force(spark, distance, segment_bits, tile_rows):
    rng = random.Random(0)
    fingerprints = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(4))]
    while len(fingerprints) < 250:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ rng.choice([-(2**63), 1, 2, 1 << rng.randrange(63)])
        )
    nodes_df = spark.createDataFrame(
        list(enumerate(fingerprints)), "node long, fingerprint long"
    )
    actual = (
        find_similar_pairs(nodes_df, distance, segment_bits, tile_rows)
        .distinct()
        .collect()
    )
    assert set(map(tuple, actual)) == links(dict(enumerate(fingerprints)), distance)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-150, 150), 300)
    edges = [
        *itertools.pairwise(chain),
        *((900, n) for n in range(500, 700)),
        (999, 999),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    expected = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(
        connected_components(
            spark.createDataFrame(edges * 2, "a long, b long")
        ).collect()
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_fingerprints_and_groups_for_edge_case_texts(spark):
    long_text = prose(0, 200_000)
    texts = [None, "", "\t", "one", "ONE", "É", "é", "a b", "a b c d", "a\x0bb  c\nd"]
    texts += [long_text, long_text + " x"]
    docs_df = make_documents_df(spark, texts)
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    actual = collect_by_id(near_duplicate_groups(docs_df.union(docs_df)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert [actual[doc_id].component_id for doc_id in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
        10,
    ]


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = make_documents_df(spark, [prose(doc_id % 2, 50) for doc_id in range(500)])
    assert collect_by_id(drop_near_duplicates(docs_df.union(docs_df))) == collect_by_id(
        docs_df.filter("doc_id < 2")
    )


def test_query_matches_brute_force(spark, sample_corpus):
    rows = read_rows(sample_corpus, "documents")
    fingerprints = {row["doc_id"]: fingerprint(row["text"]) for row in rows}
    components = compute_reference_components(fingerprints, links(fingerprints))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(map(tuple, near_duplicates(spark, sample_corpus).collect())) == expected
    )
