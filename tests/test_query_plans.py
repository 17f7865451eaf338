"""Test the execution plan properties that keep core queries efficient on large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import session_setting
from tickloom.catalog import QUERIES
from tickloom.operators.joins import BROADCAST_SETTING
from tickloom.operators.running import BLOCK_ROWS_SETTING
from tickloom.plans.marts import minute_sums, vwap_mart
from tickloom.plans.staging import stage_trades
from tickloom.sources.capture import read_table


@pytest.fixture
def final_plan(spark, sample_capture, capsys):
    def get_final_plan(query: str | DataFrame) -> str:
        df = QUERIES[query](spark, sample_capture) if isinstance(query, str) else query
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("staleness_alert", "sequence,time"),
        ("vwap_last_24h", "price,last_size,time"),
        ("dq_accepted_values", "side,received_at"),
    ],
)
def test_query_uses_single_scan_with_column_pruning(final_plan, name, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", final_plan(name))
    )
    assert scans == [columns]


def test_mart_and_reconciliation_each_scan_trades_once(
    spark, sample_capture, final_plan
):
    mart_df = vwap_mart(
        minute_sums(stage_trades(read_table(spark, sample_capture, "ticker")))
    )
    for plan in map(final_plan, [mart_df, "vwap_reconcile"]):
        assert len(re.findall(r"FileScan parquet \[[^]]*last_size", plan)) == 1


@pytest.mark.parametrize(
    "name", ["vwap_last_24h", "staleness_now", "market_movers_24h"]
)
def test_time_filter_is_pushed_down_to_scan(spark, sample_capture, capsys, name):
    QUERIES[name](spark, sample_capture).explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThan(OrEqual)?\(time,", capsys.readouterr().out
    )


def test_top_trades_are_limited_before_the_shuffle(final_plan):
    assert re.search(r"WindowGroupLimit .* Partial", final_plan("largest_trades"))


@pytest.mark.parametrize(
    "name", ["trade_markouts", "turnover_home_currency", "reported_24h_audit"]
)
def test_as_of_lookups_avoid_nested_loop_joins_and_python_udfs(final_plan, name):
    assert not re.search(
        r"NestedLoop|Cartesian|Python|InArrow|InPandas", final_plan(name)
    )


def count_ticker_scans(spark, job) -> int:
    """Run ``job`` and count scans of the raw ticker table across its SQL executions."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent_executions = status_store.executionsList().takeRight(100)
        return {
            recent_executions.apply(i).executionId()
            for i in range(recent_executions.size())
        }

    previous_ids = get_execution_ids()
    job()
    scan_count = 0
    for execution_id in get_execution_ids() - previous_ids:
        nodes = status_store.planGraph(execution_id).allNodes()
        scan_count += sum(
            "/ticker.parquet" in nodes.apply(i).desc() for i in range(nodes.size())
        )
    return scan_count


@pytest.mark.parametrize(
    ("name", "usual", "large"),
    [
        ("trade_markouts", 2, 2),
        ("volume_bars", 2, 3),
        ("sequence_order_audit", 2, 2),
        ("turnover_home_currency", 3, 4),
        ("price_spikes", 3, 4),
        ("reported_24h_audit", 2, 2),
        ("model_build_and_test", 3, 3),
    ],
)
def test_raw_table_scan_counts(spark, sample_capture, name, usual, large):
    def run_query() -> None:
        QUERIES[name](spark, sample_capture).collect()

    with session_setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        scan_counts = [count_ticker_scans(spark, run_query)]
        with (
            session_setting(spark, BROADCAST_SETTING, "0"),
            session_setting(spark, BLOCK_ROWS_SETTING, "3"),
        ):
            scan_counts.append(count_ticker_scans(spark, run_query))
    assert scan_counts == [usual, large]
