"""Test that every query with a plain SQL equivalent returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tickloom.catalog import QUERIES
from tickloom.plain_sql import plain_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, name, sample_capture, odd_capture, empty_capture
):
    def check_capture(capture: str) -> None:
        assert_matches_sql(QUERIES[name](spark, capture), capture, name)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_capture, [sample_capture, odd_capture, empty_capture]))
