"""Tests that sequence packing is lossless and that its retrieval matches the BM25 formula."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import make_documents_df, prose, read_rows
from tickloom.llm import bm25, packing, tokenizing
from tickloom.llm.arrays import mix64
from tickloom.llm.packing import Bm25Index, pack_documents
from tickloom.llm.queries import default_tokenizer_path, packed_pieces, with_checksums


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


def check_and_get_sequence_lengths(
    pieces: list, texts: dict, tokenizer: Tokenizer
) -> list[int]:
    """Assert that each token is packed exactly once with no gaps, and return sequence lengths."""
    encodings = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    tokens_by_doc = {
        key: np.array([*enc.ids, 1], "<u4") for key, enc in zip(texts, encodings)
    }
    packed_counts = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : packed_counts[piece.doc_id]]
        )
    assert packed_counts == {key: len(tokens) for key, tokens in tokens_by_doc.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("memo_bytes", [0, 2**25])
def test_wordwise_encoding_matches_full_text_encoding(
    tokenizer, monkeypatch, memo_bytes
):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", memo_bytes)
    rng = random.Random(0)
    encoder = tokenizing.WordwiseEncoder(tokenizer)
    parts = [" ", " ", " ", "\n", "\t", " ", " ", "　", "\x00", "\x1c", "'s", "'", "1"]
    parts += ["the", "é", "мир", "語", "😀", "—", ".", "<|endoftext|>", "<"]
    for batch_size in (400, 1, 400):
        texts = [
            "".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


def test_only_special_case_words_fall_back_to_tokenizer(tokenizer):
    tokenizer_spy = Mock(wraps=tokenizer, model=tokenizer.model)
    rng = random.Random(8)
    code_points = [*range(0x28, 0xD800), *range(0xE000, 0x20000)]
    parts = [*"   \n\t\r\x0b\x85\xa0\u2028\u200b.,-7²", "the", " of"]
    texts = [
        "".join(rng.choices([*parts, chr(cp)], k=12))
        for cp in rng.sample(code_points, 3000)
    ]
    texts.append("so it's over")
    ids, offsets = tokenizing.WordwiseEncoder(tokenizer_spy).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected
    assert [
        call.args[0] for call in tokenizer_spy.encode_batch_fast.call_args_list
    ] == [[" it's"]]


def test_hash_slot_collisions_do_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 3)
    encoder = tokenizing.WordwiseEncoder(tokenizer)
    for text in (prose(0, 50), prose(1, 50), prose(0, 80)):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected


def test_rejects_non_byte_level_tokenizer():
    word_bpe_path = default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k")
    with pytest.raises(ValueError, match="byte-level"):
        tokenizing.load_byte_level_tokenizer(word_bpe_path)


def test_scores_match_bm25_formula():
    rng = random.Random(1)
    texts = [rng.choices(range(60), range(60), k=rng.randint(0, 50)) for _ in range(30)]
    lengths = np.array([len(text) for text in texts])
    index = Bm25Index(mix64(np.array(sum(texts, []), np.uint64)), lengths)

    def score_term(word: int, text: list) -> float:
        doc_freq = sum(word in doc for doc in texts)
        tf = text.count(word)
        idf = max(0, math.log((len(texts) - doc_freq + 0.5) / (doc_freq + 0.5)))
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(text) / lengths.mean()))

    expected = [
        sum(score_term(word, text) for word in set(texts[0])) for text in texts[1:]
    ]
    np.testing.assert_allclose(index.scores(0)[1:], expected)


def hash_tokens(texts: list) -> tuple[np.ndarray, np.ndarray]:
    return mix64(np.concatenate(texts).astype(np.uint64)), np.array(
        [len(text) for text in texts]
    )


def test_upper_bounds_prune_most_passages_before_exact_scoring():
    rng = np.random.default_rng(4)
    corpus = hash_tokens(
        [rng.zipf(1.2, rng.integers(20, 200)) % 50_000 for _ in range(2000)]
    )
    postings = bm25._Postings.of(*corpus)
    index = Bm25Index(*corpus)
    idf = bm25._rarity(postings.counts.astype(int), 2000)
    scorer = bm25._Scorer(postings, np.ones(2000, bool), idf, corpus[1].mean())
    terms = np.arange(len(idf))
    query_terms = np.repeat(terms, postings.counts)[postings.passages == 7]
    (query,) = scorer.queries(terms, query_terms, np.array([0, len(query_terms)]))
    candidates, scores = scorer.contenders(*query, 0.0, 10)
    assert (
        set(np.argsort(-index.scores(7))[:10]) <= set(candidates)
        and len(candidates) < 20
    )
    assert (scores * bm25._WEIGHT_QUANTIZATION_STEP).tolist() == index.scores(7)[
        candidates
    ].tolist()


@pytest.mark.parametrize("longest", [200, 20_000])
def test_queries_are_batched_and_scored_exactly(longest):
    rng = np.random.default_rng(6)
    texts = [rng.zipf(1.1, longest // rng.integers(1, 40)) % 50_000 for _ in range(400)]
    corpus = hash_tokens(texts)
    postings = bm25._Postings.of(*corpus)
    index = Bm25Index(*corpus)
    idf = bm25._rarity(postings.counts.astype(int), 400)
    scorer = bm25._Scorer(postings, np.ones(400, bool), idf, corpus[1].mean())
    query_terms = [
        np.searchsorted(postings.terms, np.unique(hash_tokens([t])[0].view(int)))
        for t in texts
    ]
    query_args = (
        np.arange(len(idf)),
        np.concatenate(query_terms),
        np.cumsum([0, *map(len, query_terms)]),
    )
    batches = list(scorer.queries(*query_args))
    expected = np.array([index.scores(n) for n in range(400)])
    assert len(batches) <= 40
    for batch in batches:
        scores, expected = np.split(expected, [len(batch[0])])
        flat_indices, actual = scorer.contenders(*batch, 0.0, 5)
        top_k = (
            np.argsort(-scores, kind="stable")[:, :5]
            + 400 * np.arange(len(scores))[:, None]
        )
        assert set(top_k.ravel()) <= set(flat_indices)
        assert (actual * bm25._WEIGHT_QUANTIZATION_STEP).tolist() == scores.take(
            flat_indices
        ).tolist()
    assert not len(expected)


@pytest.mark.parametrize(("longest", "width"), [(100, 2), (30_000, 2), (70_000, 4)])
def test_upper_bounds_use_compact_dtype_and_never_underestimate(longest, width):
    rng = np.random.default_rng(9)
    texts = [np.arange(longest), *(rng.zipf(1.1, 300) % longest for _ in range(100))]
    corpus = hash_tokens(texts)
    postings = bm25._Postings.of(*corpus)
    index = Bm25Index(*corpus)
    idf = bm25._rarity(postings.counts.astype(int), 101)
    scorer = bm25._Scorer(postings, np.ones(101, bool), idf, corpus[1].mean())
    # The first passage contains every term, so querying with it maximizes each passage's score.
    ((bounds, *_),) = scorer.queries(
        np.arange(longest), np.arange(longest), np.array([0, longest])
    )
    assert bounds.itemsize == width
    assert (
        bounds[0] * scorer._unit * bm25._WEIGHT_QUANTIZATION_STEP >= index.scores(0)
    ).all()


@pytest.mark.parametrize("dense_cells", [0, 2000, 2**23])
def test_pruning_preserves_top_k_across_shards(monkeypatch, dense_cells):
    monkeypatch.setattr(bm25, "_DENSE_CELLS", dense_cells)
    monkeypatch.setattr(bm25, "_BATCH_BYTES", 3 * bm25._PART_BYTES)
    rng = np.random.default_rng(5)
    texts = [rng.zipf(1.2, rng.integers(0, 90)) % 5000 for _ in range(600)]
    texts += [texts[0]] * 150 + [np.append(texts[1], n) for n in range(140)]
    texts += [np.full(300, 9), *[np.empty(0, int)] * 9]
    index = Bm25Index(*hash_tokens(texts))
    postings = bm25._Postings.of(*hash_tokens(texts))

    def build_shard(doc_ids: np.ndarray) -> list[pa.RecordBatch]:
        batch = pa.record_batch({"doc_id": doc_ids, "ids": doc_ids})
        doc_ids_broadcast = SimpleNamespace(value=np.arange(900))
        return list(bm25._index_shard([batch], extract_terms, doc_ids_broadcast))

    def extract_terms(ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        return hash_tokens([texts[doc_id] for doc_id in ids.to_pylist()])

    shards = sum(
        map(build_shard, [np.arange(891, 900), *rng.permutation(891).reshape(3, -1)]),
        [],
    )
    query_terms = [
        np.searchsorted(postings.terms, np.unique(hash_tokens([t])[0].view(int)))
        for t in texts
    ]
    is_unused = rng.random(900) < 0.7
    depths = rng.choice([1, 4, 30, 1000], 900).tolist()
    query_args = (
        np.concatenate(query_terms),
        np.cumsum([0, *map(len, query_terms)]),
        depths,
    )
    idf = bm25._rarity(postings.counts.astype(int), 900)
    request = (
        postings.terms,
        idf,
        *query_args,
        np.packbits(is_unused, bitorder="little"),
    )
    (results,) = bm25._search_shards(
        shards, SimpleNamespace(value=request), postings.lengths.mean()
    )
    query_ids = results["query"].to_numpy()
    passage_ids = results["number"].to_numpy()
    for seed, depth in enumerate(depths):
        ranked = np.argsort(-index.scores(seed), kind="stable")
        assert (
            passage_ids[query_ids == seed].tolist()
            == ranked[is_unused[ranked]][:depth].tolist()
        )


def test_sequences_are_filled_from_seed_topic(spark):
    rng = random.Random(2)
    topics = [prose(topic, 40).split() for topic in range(8)]
    docs_df = make_documents_df(
        spark, [" ".join(rng.choices(topics[n % 8], k=20)) for n in range(400)]
    )
    topics_by_sequence = defaultdict(set)
    for piece in pack_documents(
        docs_df, default_tokenizer_path(), window=256
    ).collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 8)
    assert (
        sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values())
        < 8
        < len(topics_by_sequence) / 8
    )


def test_seed_neighbour_is_retrieved_across_shards(spark, tokenizer):
    decoded = (tokenizer.decode([token_id]) for token_id in range(1000, 20_000))
    words = [
        word
        for word in decoded
        if word[0] == " " and word[1:].isalpha() and word.islower()
    ]
    # Two passages fill a window, and each passage shares a word only with the other in its pair.
    texts = ["".join([words[n // 2], *words[100 + 30 * n :][:30]]) for n in range(120)]
    docs_by_sequence = defaultdict(set)
    packed_df = pack_documents(
        make_documents_df(spark, texts), default_tokenizer_path(), 64, shard_tokens=1024
    )
    for piece in packed_df.collect():
        docs_by_sequence[piece.sequence_id].add(piece.doc_id)
    assert sorted(map(sorted, docs_by_sequence.values())) == [
        [n, n + 1] for n in range(0, 120, 2)
    ]


def test_planner_always_selects_highest_scoring_unused_passage(spark, monkeypatch):
    rng = random.Random(3)
    words = prose("words", 150).split()
    texts = [rng.choices(words, range(150), k=rng.randint(0, 25)) for _ in range(100)]
    texts += texts[:1] * 20
    doc_freq = Counter(word for text in texts for word in set(text))
    avg_length = sum(map(len, texts)) / len(texts)

    def score(seed: int, candidate: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(texts[candidate]) / avg_length)
        term_scores = []
        for word in set(texts[seed]):
            idf = max(
                0,
                math.log((len(texts) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)),
            )
            tf = texts[candidate].count(word)
            term_scores.append(idf * tf * 2.2 / (tf + length_norm))
        return math.fsum(term_scores)

    placements, original_plan = [], packing._plan
    monkeypatch.setattr(
        packing,
        "_plan",
        lambda *args: placements.extend(original_plan(*args)) or iter(placements),
    )
    # Use a low result limit so that seeds exhaust their rankings and must query again.
    monkeypatch.setattr(bm25, "_ANSWER_ROWS", 100)
    docs_df = make_documents_df(
        spark, ["".join(f" {word}" for word in text) for text in texts]
    )
    pieces = pack_documents(
        docs_df, default_tokenizer_path(), window=128, shard_tokens=2048
    ).collect()
    remaining = {piece.doc_id: piece.doc_tokens for piece in pieces}
    n_windows = math.ceil(sum(remaining.values()) / 128)
    seeds = {}
    for doc_id, _, length, sequence_id, offset in placements:
        seed = seeds.setdefault(sequence_id, doc_id)
        unused = [candidate for candidate in sorted(remaining) if remaining[candidate]]
        assert offset == 0 or doc_id == max(unused, key=partial(score, seed))
        remaining[doc_id] -= length
    assert (len(remaining), any(remaining.values()), len(seeds)) == (
        len(texts),
        False,
        n_windows,
    )


def test_search_drops_used_passages_and_preserves_global_ranking(
    spark, monkeypatch, tokenizer
):
    rng = random.Random(7)
    words = prose("words", 300).split()
    texts = [
        " ".join(rng.choices(words, range(300), k=rng.randint(0, 12)))
        for _ in range(150)
    ]
    ids = [[*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts]
    offsets = np.cumsum([0, *map(len, ids)])
    full_index = Bm25Index(
        *packing._Spelling.of(tokenizer).words(np.concatenate(ids), offsets)
    )
    index_sizes = []
    original_neighbours = bm25.CorpusIndex.neighbours

    def check_neighbours(corpus, seeds, depths, candidates):
        shards = bm25._read_shards(corpus._shards.toArrow().to_batches())
        index_sizes.append(sum(len(passage_ids) for passage_ids, _ in shards))
        rankings = original_neighbours(corpus, seeds, depths, candidates)
        for seed, depth, top_k in zip(seeds, depths, rankings):
            ranked = np.argsort(-full_index.scores(seed), kind="stable")
            assert (
                top_k.tolist()
                == ranked[candidates[ranked]][: max(depth, len(top_k))].tolist()
            )
        return rankings

    monkeypatch.setattr(bm25.CorpusIndex, "neighbours", check_neighbours)
    packed_df = pack_documents(
        make_documents_df(spark, texts),
        default_tokenizer_path(),
        128,
        shard_tokens=1024,
    )
    check_and_get_sequence_lengths(
        with_checksums(packed_df).collect(), dict(enumerate(texts)), tokenizer
    )
    assert index_sizes[0] == 150 and index_sizes[-1] <= 75


def test_planner_decodes_at_most_one_shard_on_driver(spark, monkeypatch, tokenizer):
    token_counts, original_plan = [], packing._plan

    def plan_spy(passages, extract_terms, *args):
        def extract_terms_spy(ids):
            token_counts.extend(
                len(token_bytes) // 2 for token_bytes in ids.to_pylist()
            )
            return extract_terms(ids)

        return original_plan(passages, extract_terms_spy, *args)

    monkeypatch.setattr(packing, "_plan", plan_spy)
    texts = [prose(n, 12) for n in range(100)]
    packed_df = pack_documents(
        make_documents_df(spark, texts), default_tokenizer_path(), 64, shard_tokens=2048
    )
    check_and_get_sequence_lengths(
        with_checksums(packed_df).collect(), dict(enumerate(texts)), tokenizer
    )
    assert 0 < sum(token_counts) <= 2048


def test_packs_edge_case_documents_and_spreads_duplicates_across_shards(
    spark, tokenizer
):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        prose(0, 60_000),
        *["the same text " * 9] * 600,
    ]
    docs_df = make_documents_df(spark, texts)
    packed_df = pack_documents(
        docs_df.union(docs_df), default_tokenizer_path(), window=64, shard_tokens=2048
    )
    pieces = with_checksums(packed_df).collect()
    assert (
        max(check_and_get_sequence_lengths(pieces, dict(enumerate(texts)), tokenizer))
        == 64
    )
    assert len({piece.sequence_id >> 33 for piece in pieces if piece.doc_id > 4}) >= 8


def test_query_packs_sample_with_minimal_padding(spark, sample_corpus, tokenizer):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_corpus, "documents")
    }
    lengths = check_and_get_sequence_lengths(
        packed_pieces(spark, sample_corpus).collect(), texts, tokenizer
    )
    assert max(lengths) == 2048
    assert len(lengths) == math.ceil(sum(lengths) / 2048)
