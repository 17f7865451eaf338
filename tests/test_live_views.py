"""Test that final live view results are independent of batching, ordering, restarts and crashes."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_data
from tests.support import (
    add_stream_file,
    assert_matches_sql,
    parse_utc,
    make_df,
    make_messages,
    run_with_crashes,
    make_tick,
    values,
)
from tickloom.catalog import LIVE_VIEWS
from tickloom.functions.clock import SECOND
from tickloom.schemas import FEED_MESSAGES_SCHEMA, TICKER_SCHEMA
from tickloom.sources.capture import read_table
from tickloom.sources.files import replay_in_order, stream_files
from tickloom.storage.table import Load, Table
from tickloom.streaming import lookback, watermarked
from tickloom.streaming.runner import LiveView, await_query
from tickloom.streaming.vwap import ClosedVwapView


def collect_after_each_batch(view: LiveView, *batches: list[dict]) -> list[list[tuple]]:
    """Apply the batches in order and return a snapshot of the view after each one."""
    schema = FEED_MESSAGES_SCHEMA if view.follows_feed else TICKER_SCHEMA
    snapshots = []
    for batch_number, rows in enumerate(batches):
        view.apply(
            view.select(make_df(view.spark, rows, schema)), Load("test", batch_number)
        )
        view.settle()
        snapshots.append(values(view.read()))
    return snapshots


@pytest.fixture
def view(spark, tmp_path: Path):
    return lambda name: LIVE_VIEWS[name](spark, f"{tmp_path}/view")


def test_late_trade_is_aggregated_by_event_time(view):
    late_tick = make_tick("09:00:30", 20.0, received_at=parse_utc("2024-04-01 00:00"))
    assert collect_after_each_batch(
        view("minute_rollup"), [make_tick("09:00:10")], [late_tick]
    ) == [
        [(parse_utc("09:00"), 1.0, 10.0, 1)],
        [(parse_utc("09:00"), 2.0, 30.0, 2)],
    ]


def test_late_trade_merges_bursts_across_midnight(view):
    start, end = "2024-02-29 23:59:00", "00:01:00"
    before, after = collect_after_each_batch(
        view("trading_bursts"), [make_tick(start), make_tick(end)], [make_tick("00:00")]
    )
    assert len(before) == 2
    assert after == [("AAA-ZUD", parse_utc(start), parse_utc(end), 3, 3.0, 10.0)]


def test_alert_fires_on_global_event_time_and_is_retracted_by_late_message(view):
    other_product_ticks = [
        make_tick(time, product_id="BBB-ZUD") for time in ("09:00:30", "09:01:10")
    ]
    snapshots = collect_after_each_batch(
        view("product_alerts"),
        [make_tick("09:00")],
        other_product_ticks,
        [make_tick("09:00:59")],
    )
    assert snapshots == [[], [("AAA-ZUD", parse_utc("09:01"), "firing")], []]


def test_new_trade_ids_open_split_and_close_gaps(view):
    batches = [
        [make_tick(None, trade_id=n) for n in ids]
        for ids in ([61, 66], [64, 64], [62, 63, 65])
    ]
    assert collect_after_each_batch(view("open_gaps"), *batches) == [
        [("AAA-ZUD", 62, 65, 4)],
        [("AAA-ZUD", 62, 63, 2), ("AAA-ZUD", 65, 65, 1)],
        [],
    ]


def test_finalized_interval_is_published_once_and_never_updated(view):
    vwap_view = view("closed_vwap")
    on_time_tick = make_tick("09:04", 20.0, received_at=parse_utc("09:14:59"))
    late_tick = make_tick("09:04", 90.0, received_at=parse_utc("09:15"))
    published = [("AAA-ZUD", parse_utc("09:00"), 2, 2.0, 15.0)]
    batches = (
        [make_tick("09:01")],
        [on_time_tick, make_tick("09:15")],
        [late_tick, make_tick("09:20")],
    )
    assert collect_after_each_batch(vwap_view, *batches) == [[], published, published]
    assert values(vwap_view.late.read(), "price") == [(90.0,)]


def test_sub_minute_grace_period_publishes_no_duplicates(spark, tmp_path):
    vwap_view = ClosedVwapView(spark, str(tmp_path), grace=30 * SECOND)
    snapshots = collect_after_each_batch(
        vwap_view, [make_tick("09:01"), make_tick("09:05:45")], [make_tick("09:08")]
    )
    assert snapshots == [[("AAA-ZUD", parse_utc("09:00"), 1, 1.0, 10.0)]] * 2


def test_match_is_unpaired_until_its_tick_arrives(view):
    def make_trade_batch(message_type: str, message_id: int, time: str) -> list[dict]:
        payload = json.dumps(
            {"type": message_type, "product_id": "AAA-ZUD", "trade_id": 5}
        )
        return make_messages(payload, first_id=message_id, received_at=parse_utc(time))

    first_batch = make_trade_batch("match", 3, "00:00:30") + make_trade_batch(
        "ticker", 1, "00:01:30.000001"
    )
    assert collect_after_each_batch(
        view("match_pairs"),
        first_batch,
        make_trade_batch("ticker", 2, "2024-02-29 23:59:30"),
    ) == [
        [(3, "AAA-ZUD", 5, None, None)],
        [(3, "AAA-ZUD", 5, 2, -60_000_000)],
    ]


def test_stale_update_does_not_restore_removed_price_level(view):
    def make_book_batch(
        message_type: str, message_id: int, **fields: list
    ) -> list[dict]:
        return make_messages(
            json.dumps({"type": message_type, "product_id": "A", **fields}),
            first_id=message_id,
        )

    # The malformed entries are synthetic.
    snapshot = make_book_batch(
        "snapshot", 1, bids=[["1.50", "2"], "junk", [3], [1, 4], {"a": 1}], asks=None
    )
    removal = make_book_batch("l2update", 3, changes=[["buy", "1.5", "0"]])
    stale_update = make_book_batch("l2update", 2, changes=[["buy", "1.5", "9"]])
    unchanged_level = (1, "A", "buy", 1.0, 4.0, 1)
    assert collect_after_each_batch(
        view("order_books"), snapshot, removal, stale_update
    ) == [
        [unchanged_level, (1, "A", "buy", 1.5, 2.0, 1)],
        [unchanged_level],
        [unchanged_level],
    ]


def test_deleted_checkpoint_causes_no_data_loss(spark, tmp_path, view):
    for minute in ("09:00", "09:01"):
        add_stream_file(tmp_path / "source", [make_tick(minute)])
        ticks_view = view("distinct_ticks").catch_up(
            stream_files(spark, f"{tmp_path}/source", TICKER_SCHEMA)
        )
        shutil.rmtree(tmp_path / "view" / "checkpoint")
    assert ticks_view.read().count() == 2


def test_running_view_is_readable_between_batches(spark, tmp_path, view):
    add_stream_file(tmp_path / "source", [make_tick("09:00")])
    stream_df = stream_files(spark, f"{tmp_path}/source", TICKER_SCHEMA)
    query = view("minute_rollup").start(stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert values(view("minute_rollup").read(), "num_trades") == [(1,)]
    finally:
        query.stop()


def test_watermarked_vwap_recovers_state_after_restart(spark, tmp_path):
    def run_stream(*rows: dict) -> None:
        add_stream_file(tmp_path / "source", rows)
        stream_df = stream_files(spark, f"{tmp_path}/source", TICKER_SCHEMA)
        vwap_df = watermarked.final_vwap(stream_df, "10 minutes", drop_repeats=True)
        await_query(
            watermarked.start_parquet_sink(
                vwap_df, f"{tmp_path}/out", f"{tmp_path}/state"
            )
        )

    run_stream(make_tick("09:01"), make_tick("09:08"))
    run_stream(make_tick("09:01"), make_tick("09:04", 20.0), make_tick("09:16"))
    assert values(spark.read.parquet(f"{tmp_path}/out")) == [
        (parse_utc("09:00"), 2.0, 30.0, 15.0, 2)
    ]


def test_watermark_drops_no_rows_when_backlog_is_replayed_in_order(spark, tmp_path):
    times = ["09:30", "1969-12-31 23:59:30", "09:00", "12:00", "07:00", "09:00:10"]
    for time in times:
        add_stream_file(tmp_path / "source", [make_tick(time)])
    streams = {
        "ordered": replay_in_order(
            spark.read.parquet(f"{tmp_path}/source"), "time", batch_files=1
        ),
        "as it is": stream_files(
            spark, f"{tmp_path}/source", TICKER_SCHEMA, batch_files=1
        ),
    }
    dropped_counts = {}
    for name, stream_df in streams.items():
        minutes_df = watermarked.final_minutes(stream_df, "10 minutes")
        query = watermarked.start_parquet_sink(
            minutes_df, f"{tmp_path}/{name}", f"{tmp_path}/state/{name}"
        )
        await_query(query)
        dropped_counts[name] = watermarked.count_dropped_by_watermark(query)
    assert dropped_counts["ordered"] == 0 < dropped_counts["as it is"]
    expected = [
        (parse_utc("1969-12-31 23:59"), 1),
        (parse_utc("07:00"), 1),
        (parse_utc("09:00"), 2),
        (parse_utc("09:30"), 1),
    ]
    assert (
        values(spark.read.parquet(f"{tmp_path}/ordered"), "minute", "num_trades")
        == expected
    )


def test_finalized_intervals_are_independent_of_backlog_order(
    spark, tmp_path, view, odd_capture
):
    for part in range(3):
        add_stream_file(tmp_path / "source", odd_data.tables()["ticker"][part::3])
    stream_df = stream_files(spark, f"{tmp_path}/source", TICKER_SCHEMA, batch_files=1)
    vwap_view = view("closed_vwap").catch_up(stream_df).finish()
    assert_matches_sql(vwap_view.read(), odd_capture, "stream_closed_vwap")


def test_only_finish_bypasses_arrival_time_cutoff_and_rejects_further_input(
    spark, tmp_path, view
):
    def ingest(row: dict) -> LiveView:
        add_stream_file(tmp_path / "source", [row])
        return view("closed_vwap").catch_up(
            stream_files(spark, f"{tmp_path}/source", TICKER_SCHEMA)
        )

    ingest(make_tick("09:01"))
    assert ingest(make_tick("09:20", received_at=parse_utc("09:02"))).read().isEmpty()
    assert values(
        ingest(make_tick("09:03", 20.0)).finish().read(), "num_trades", "vwap"
    ) == [(2, 15.0)]
    with pytest.raises(StreamingQueryException, match="declared to have ended"):
        ingest(make_tick("09:04"))


@pytest.mark.parametrize("name", ["trading_bursts", "product_alerts"])
def test_late_row_rewrites_only_affected_and_latest_partitions(spark, view, name):
    live_view = view(name)
    collect_after_each_batch(
        live_view, [make_tick(f"2024-03-0{day} 09:00") for day in range(1, 6)]
    )
    tables = [
        table
        for table in vars(live_view).values()
        if getattr(table, "time_column", None)
    ]
    unaffected_dates = {parse_utc(f"2024-03-0{day}").date() for day in (1, 3, 4)}
    paths_before = [table.folders(unaffected_dates) for table in tables]
    live_view.apply(
        live_view.select(make_df(spark, [make_tick("2024-03-02 12:00")])), Load("late")
    )
    assert [table.folders(unaffected_dates) for table in tables] == paths_before


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplicates_against_history_with_and_without_broadcast(
    view, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookback, "_BROADCAST_ROWS", broadcast_rows)
    first_batch = [make_tick("09:00"), make_tick(None)]
    assert (
        len(
            collect_after_each_batch(
                view("distinct_ticks"),
                first_batch,
                [*first_batch, make_tick("09:00", 11.0)],
            )[-1]
        )
        == 3
    )


def test_entry_with_duplicate_json_key_does_not_invalidate_snapshot(view):
    # The malformed entry is synthetic.
    prefix = '{"type":"snapshot","product_id":"A","bids":'
    messages = make_messages(
        prefix + '[["5","5"]]}', prefix + '[["1","2"],{"a":1,"a":2}]}'
    )
    assert collect_after_each_batch(view("order_books"), messages) == [
        [(1, "A", "buy", 1.0, 2.0, 2)]
    ]


def test_charts_are_zero_filled_after_feed_stops(spark, tmp_path, view):
    add_stream_file(
        tmp_path / "source",
        [make_tick("09:01", 10.0), make_tick("09:01", 20.0), make_tick("09:02", 0.0)],
    )
    stream_df = stream_files(spark, f"{tmp_path}/source", TICKER_SCHEMA)
    assert run_with_crashes(lambda: view("charts").catch_up(stream_df)) > 0
    charts_df = view("charts").read(parse_utc("09:10:30")).select("period", "value")
    rate, vwap = (
        values(charts_df.filter(f"chart = '{name}'")) for name in ("rate", "vwap")
    )
    assert [count for _, count in rate] == [2, 1, *[0] * 7]
    assert len(vwap) == 288 and vwap[-2:] == [
        (parse_utc("09:00"), 15.0),
        (parse_utc("09:05"), 0.0),
    ]
