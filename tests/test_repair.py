"""Repair jobs are safe to interrupt and retry, and modify only the affected data."""

from datetime import date

from tests.support import (
    assert_matches_sql,
    run_with_crashes,
    values,
)
from tickloom.repair import rollups
from tickloom.schemas import TICKER_SCHEMA
from tickloom.sources.capture import read_table
from tickloom.storage.table import Load, Table


def test_rollup_merge_is_idempotent_on_retry(spark, tmp_path, odd_capture):
    rollup = rollups.product_rollup(spark, str(tmp_path))
    rollup.append(read_table(spark, odd_capture, "minute_increments"))

    def merge():
        return rollups.merge_trades(
            rollup, read_table(spark, odd_capture, "ticker"), Load("day")
        )

    assert run_with_crashes(merge) == 1
    assert_matches_sql(merge(), odd_capture, "rollup_merge_trades")


def test_totals_are_unchanged_during_and_after_compaction(spark, tmp_path, odd_capture):
    rollup = rollups.product_rollup(spark, str(tmp_path))
    rollup.append(read_table(spark, odd_capture, "minute_increments"))

    def check_totals_and_compact() -> None:
        assert_matches_sql(rollup.read(), odd_capture, "rollup_compaction")
        rollup.compact()

    assert run_with_crashes(check_totals_and_compact) == 1
    check_totals_and_compact()
    assert_matches_sql(rollup.increments(), odd_capture, "rollup_compaction")
