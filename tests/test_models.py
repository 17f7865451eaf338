"""Test the rollup, marts and monitoring series on inputs small enough to verify by hand."""

import pytest

from tests.support import parse_utc, make_df, make_tick, values
from tickloom.market.volume_bars import build_volume_bars
from tickloom.monitoring import freshness
from tickloom.plans import build, marts
from tickloom.plans.staging import stage_trades
from tickloom.plans.views import register_views
from tickloom.quality.reconcile import reconcile

# Price and size of ten trades whose per-minute totals are known.
KNOWN_TRADES = [
    (97819.82, 0.0000002),
    (97836.53, 0.00027044),
    (97838.19, 0.28317495),
    (97836.92, 0.18),
    (97829.29, 0.03068486),
    (97829.28, 0.00272981),
    (97821.92, 0.17978),
    (97819.89, 0.00003027),
    (97824.75, 0.00184414),
    (97824.76, 0.00436809),
]

MORNING_TICKS = [
    make_tick("09:03:10", 10.0, 1.0),
    make_tick("09:04:59.999999", 20.0, 3.0),
    make_tick("09:10", 30.0, 0.0),
    make_tick("09:11", 40.0, 2.0),
    make_tick(None, 50.0, 9.0),
]


@pytest.fixture
def morning(spark):
    return make_df(spark, MORNING_TICKS)


@pytest.mark.parametrize(
    "totals",
    [
        [("15:46", 0.68288276, 66808.47772690759, 10)],
        [
            ("15:46", 0.49413045, 48344.326704027095, 5),
            ("15:47", 0.18438422, 18036.843666972098, 4),
            ("15:48", 0.00436809, 427.3073559084, 1),
        ],
    ],
)
def test_minute_sums_match_known_totals(spark, totals):
    times = [f"{minute}:04" for minute, *_, count in totals for _ in range(count)]
    rows = [
        make_tick(time, *trade) for time, trade in zip(times, KNOWN_TRADES, strict=True)
    ]
    assert values(marts.minute_sums(stage_trades(make_df(spark, rows)))) == [
        (parse_utc(minute), *(pytest.approx(metric, rel=1e-12) for metric in metrics))
        for minute, *metrics in totals
    ]


def test_mart_zero_fills_empty_intervals_up_to_as_of_time(morning):
    mart_df = marts.vwap_mart(
        marts.minute_sums(stage_trades(morning)), as_of=parse_utc("09:20:59")
    )
    assert values(mart_df) == [
        (parse_utc("09:00"), 4.0, 70.0, 17.5, 2),
        (parse_utc("09:05"), 0.0, 0.0, 0.0, 0),
        (parse_utc("09:10"), 2.0, 80.0, 40.0, 1),
        (parse_utc("09:15"), 0.0, 0.0, 0.0, 0),
    ]


@pytest.mark.parametrize(
    ("now", "oldest_vwap"), [("09:00:00", 17.5), ("09:00:01", 0.0)]
)
def test_trailing_vwap_aggregates_oldest_interval_only_if_complete(
    morning, now, oldest_vwap
):
    chart_rows = marts.trailing_vwap(
        morning, as_of=parse_utc(f"2024-03-02 {now}")
    ).collect()
    assert len(chart_rows) == 288
    assert chart_rows == sorted(chart_rows, reverse=True)
    assert chart_rows[-1] == (parse_utc("09:00"), oldest_vwap)


@pytest.mark.parametrize(
    ("now", "state"), [("09:11:59.999999", "normal"), ("09:12", "firing")]
)
def test_alert_fires_one_minute_after_the_last_message(morning, now, state):
    assert freshness.check_staleness(morning, parse_utc(now)).first().state == state


def test_reconciliation_detects_volume_mismatch(morning):
    staged_df = stage_trades(morning.filter("last_size > 0"))
    mart_df = marts.vwap_mart(marts.minute_sums(staged_df))
    assert reconcile(mart_df, staged_df).isEmpty()
    modified_df = mart_df.replace({4.0: 4.0002, 2.0: 2.00005}, subset=["total_volume"])
    assert values(reconcile(modified_df, staged_df), "minute") == [
        (parse_utc("09:00"),)
    ]


def test_rebuild_overwrites_previous_output(morning, tmp_path):
    build.build_models(morning, str(tmp_path))
    models = build.build_models(morning.filter("price < 25"), str(tmp_path))
    assert models.staging.count() == models.per_minute.count() == 2
    assert values(models.mart) == [(parse_utc("09:00"), 4.0, 70.0, 17.5, 2)]


def test_models_can_be_queried_in_sql(spark, morning):
    register_views(morning)
    empty_minute_count_df = spark.sql(
        "SELECT count(*) FROM minutes ANTI JOIN trades_per_minute USING (minute)"
    )
    assert empty_minute_count_df.first()[0] == 5
    assert spark.sql("SELECT max(vwap) FROM vwap_5_minute").first()[0] == 40.0


def test_volume_bars_round_sizes_half_up_and_distribute_identical_trades(spark):
    sizes = {"A": 0.000000004, "B": 0.000000005, "C": 1.000000015, "D": 123456789.5}
    rows = [
        make_tick("09:00", size=size, product_id=product)
        for product, size in sizes.items()
    ]
    bars_df = build_volume_bars(
        make_df(spark, rows + [make_tick("09:00", product_id="E")] * 7), bars=3
    )
    assert values(bars_df, "product_id", "bar", "volume") == [
        ("B", 0, 0.00000001),
        ("C", 0, 1.00000002),
        ("D", 0, 123456789.5),
        ("E", 0, 3.0),
        ("E", 1, 2.0),
        ("E", 2, 2.0),
    ]


@pytest.mark.parametrize("giant", [1e12, 1e22, 1e300])
def test_volume_bars_preserve_precision_with_extreme_trade_sizes(spark, giant):
    small_trades = [make_tick("09:01", size=0.00000001)] * 6
    rows = [
        make_tick("09:00", 1.0, giant),
        *small_trades,
        make_tick("09:01:30", 1.0, giant),
    ]
    assert values(
        build_volume_bars(make_df(spark, rows)), "bar", "num_trades", "volume"
    ) == [
        (0, 1, pytest.approx(giant)),
        (24, 3, 0.00000003),
        (25, 4, pytest.approx(giant)),
    ]
