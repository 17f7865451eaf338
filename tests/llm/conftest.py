"""Shared corpus fixtures for the corpus operator tests."""

import pytest

from tests.llm.support import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(sample_capture: str) -> str:
    """A sample corpus of 1,000 documents with pages, labels, benchmark items and embeddings."""
    return sample_capture


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small corpus with nulls in every column, duplicate rows, and empty and very long texts."""
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
