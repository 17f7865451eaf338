"""Test all queries on edge-case and empty corpora, and test the pipeline end to end."""

import pytest

import corpus_pipeline
from tests.llm.support import collect_by_id, prose, write_corpus
from tickloom.llm import queries
from tickloom.llm.corpus import read_corpus_table
from tickloom.storage.scratch import materialize


@pytest.mark.parametrize(
    ("query", "odd_rows"),
    [
        (queries.personal_data, 14),
        (queries.page_texts, 5),
        (queries.document_languages, 14),
        (queries.toxic_documents, 14),
        (queries.document_likelihoods, 11),
        (queries.near_duplicates, 11),
        (queries.repeated_passages, 11),
        (queries.contaminated_documents, 11),
        (queries.nearest_embeddings, 2),
        (queries.packed_pieces, None),
        (corpus_pipeline.run, None),
    ],
)
def test_query_handles_edge_case_and_empty_corpora(
    spark, odd_corpus, empty_corpus, query, odd_rows
):
    edge_case_df = query(spark, odd_corpus)
    empty_df = query(spark, empty_corpus)
    rows = edge_case_df.collect()
    assert rows and odd_rows in (None, len(rows))
    assert (empty_df.collect(), empty_df.dtypes) == ([], edge_case_df.dtypes)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insult and the email address are synthetic.
    texts = [prose(n, 60) + " zorblat zorblat" * (n % 4 == 0) for n in range(200)]
    texts += [
        texts[1].upper(),
        f"{prose(-1, 50)} {prose('item', 30)}",
        f"{prose(-2, 50)} a@b.cd",
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "en", "web", len(text)) for n, text in enumerate(texts)],
        labels=[(n, 1, int(n % 4 == 0)) for n in range(120)],
        benchmark=[(0, prose("item", 30))],
    )
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    input_dtypes = docs_df.dtypes
    snapshots = [collect_by_id(docs_df)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        snapshots.append(collect_by_id(docs_df))

    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(snapshots, snapshots[1:])
    ]
    assert dropped_ids == [set(range(0, 200, 4)), {200}, {201}, set()]
    redacted = f"{prose(-2, 50)} [EMAIL]"
    changed_rows = [
        tuple(row)
        for doc_id, row in snapshots[-1].items()
        if row != snapshots[0][doc_id]
    ]
    assert changed_rows == [(202, redacted, "en", "web", len(redacted))]
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, corpus_dir).collect()
    } == set(snapshots[-1])
