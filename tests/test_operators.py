"""Test each execution path of the distributed operators against local reference implementations."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import parse_utc, make_df, session_setting, values
from tickloom.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    SECOND,
    bucket,
    floor_time,
)
from tickloom.operators import moves
from tickloom.operators.clipping import sigma_clip
from tickloom.operators.correlation import correlation_matrix
from tickloom.operators.joins import BROADCAST_SETTING, salted_join
from tickloom.operators.moves import threshold_moves
from tickloom.operators.quantiles import exact_quantiles
from tickloom.operators.running import (
    BLOCK_ROWS_SETTING,
    RunningAggregate,
    time_axis,
    running_totals,
)
from tickloom.operators.runs import id_runs
from tickloom.operators.smoothing import ewma
from tickloom.operators.spine import time_bounds, fill_gaps_descending, build_spine
from tickloom.schemas import DOUBLE, LONG, TEXT, TIME, schema_of

POINT_SCHEMA = schema_of(key=TEXT, time=TIME, value=DOUBLE, weight=LONG)
START = parse_utc("23:58")


def make_points_df(spark, rows):
    return make_df(
        spark, [dict(zip(POINT_SCHEMA.names, row)) for row in rows], POINT_SCHEMA
    ).repartition(5)


def group_by_key(rows) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for key, *rest in sorted(rows):
        groups[key].append(tuple(rest))
    return groups


def generate_skewed_rows(num_rows: int, sample_value) -> list[tuple]:
    """Generate rows skewed toward one hot key, with many duplicate timestamps."""
    rng = random.Random(num_rows)
    step = SECOND / 2
    return [
        (
            rng.choice("aaaabc"),
            START + rng.randrange(600) * step,
            sample_value(rng),
            rng.randint(1, 9),
        )
        for _ in range(num_rows)
    ]


def get_max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def fixed_shuffles(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic plans on large inputs."""
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


def test_bucket_and_floor_time_ignore_time_zones_and_agree_before_epoch(spark):
    expected_starts = {
        parse_utc("1969-12-31 23:59:59.999999"): parse_utc("1969-12-31 23:55"),
        parse_utc("2024-09-29 02:50:00"): parse_utc("2024-09-29 02:50"),
        parse_utc("2024-04-07 03:04:59"): parse_utc("2024-04-07 03:00"),
    }
    df = make_points_df(spark, [("a", time) for time in expected_starts])
    for bucket_fn in (bucket, floor_time):
        assert (
            dict(df.select("time", bucket_fn("time", FIVE_MINUTES)).collect())
            == expected_starts
        )


def test_spine_is_end_exclusive_and_skips_empty_ranges(spark):
    end_times = {
        "long": START + 2 * DAY + SECOND,
        "exact": START + DAY,
        "empty": START,
        "open": None,
    }
    ranges_df = make_points_df(spark, list(end_times.items()))
    start = lit(str(START)).cast("timestamp_ntz")
    assert values(
        build_spine(ranges_df, start, col("time"), MINUTE, "minute", ["key"])
    ) == [
        (key, START + i * MINUTE)
        for key, count in (("exact", 1440), ("long", 2881))
        for i in range(count)
    ]


@pytest.mark.parametrize("block_rows", ["1", "30", "100000"])
def test_running_totals(spark, block_rows):
    rows = generate_skewed_rows(
        400, lambda rng: rng.choice([None, None, float(rng.randrange(-50, 50))])
    )
    aggregates = {
        "sum": RunningAggregate("sum", "value"),
        "max": RunningAggregate("max", "value", "before"),
        "min": RunningAggregate("min", "value", "after"),
    }
    with session_setting(spark, BLOCK_ROWS_SETTING, block_rows):
        result_df = running_totals(
            make_points_df(spark, rows), ["key"], time_axis("time"), aggregates
        )

    def compute_expected(key, current_time):
        series = [
            (time, value)
            for row_key, time, value, _ in rows
            if row_key == key and value is not None
        ]
        prefix_values = [value for time, value in series if time <= current_time]
        preceding_max = max(
            (value for time, value in series if time < current_time), default=None
        )
        following_min = min(
            (value for time, value in series if time > current_time), default=None
        )
        return (
            key,
            current_time,
            sum(prefix_values) if prefix_values else None,
            preceding_max,
            following_min,
        )

    positions = sorted({row[:2] for row in rows})
    assert values(result_df, "key", "time", *aggregates) == [
        compute_expected(*position) for position in positions
    ]


@pytest.mark.usefixtures("fixed_shuffles")
def test_running_totals_distribute_skewed_minute_across_partitions(spark):
    df = make_points_df(
        spark, [("a", START + timedelta(milliseconds=20 * n), 1.0) for n in range(3000)]
    )
    with session_setting(spark, BLOCK_ROWS_SETTING, "100"):
        totals_df = running_totals(
            df, ["key"], time_axis("time"), {"sum": RunningAggregate("sum", "value")}
        )
    assert get_max_partition_share(totals_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join(spark, how):
    skewed_df = make_points_df(
        spark, [*generate_skewed_rows(200, lambda _: 1.0), *[(None, START)] * 90]
    )
    summary_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, n int"
    )
    result_df = salted_join(skewed_df, summary_df, ["key"], how)
    assert values(result_df) == values(skewed_df.join(summary_df, "key", how))


@pytest.mark.usefixtures("fixed_shuffles")
def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    # Derive the key from id because Spark would constant-fold a literal join key.
    duplicates_df = spark.range(6400, numPartitions=64).selectExpr(
        "chr(97 + id div 6400) AS key"
    )
    summary_df = spark.createDataFrame([("a", 1)], "key string, n int")
    assert (
        get_max_partition_share(salted_join(duplicates_df, summary_df, ["key"])) < 0.5
    )


def test_id_runs_cover_each_id_once(spark):
    rng = random.Random(2)
    ids = [
        -(2**63),
        2**63 - 2,
        2**63 - 1,
        *range(640, 900),
        *rng.choices(range(-200, 200), k=500),
    ]
    df = make_df(spark, [{"id": row_id} for row_id in ids], schema_of(id=LONG))
    runs = values(id_runs(df, [], "id"))
    assert [
        row_id for first, last in runs for row_id in range(first, last + 1)
    ] == sorted(set(ids))
    assert (640, 703) in runs


@pytest.mark.parametrize("weight", [None, "weight"])
def test_exact_quantiles(spark, weight):
    def sample_value(rng):
        negative = -rng.random()
        near_one = 1 + rng.random() / 1e6
        return rng.choice([0.0, 5.0, negative, near_one, 10 ** rng.uniform(-9, 9)])

    rows = [*generate_skewed_rows(900, sample_value), ("alone", START, 3.0, 1)]
    probabilities = {"p1": Fraction(1, 100), "p50": Fraction(1, 2), "p100": Fraction(1)}

    def compute_quantile(group, probability):
        pairs = sorted(
            (value, row_weight if weight else 1) for _, value, row_weight in group
        )
        cum_weights = list(accumulate(row_weight for _, row_weight in pairs))
        return next(
            value
            for (value, _), n in zip(pairs, cum_weights)
            if n >= probability * cum_weights[-1]
        )

    result_df = exact_quantiles(
        make_points_df(spark, rows), ["key"], "value", probabilities, weight
    )
    assert values(result_df, "key", *probabilities) == [
        (
            key,
            *(
                compute_quantile(group, probability)
                for probability in probabilities.values()
            ),
        )
        for key, group in group_by_key(rows).items()
    ]


@pytest.mark.parametrize("broadcast_bytes", ["0", "10000000"])
def test_sigma_clip(spark, broadcast_bytes):
    scales = [1] * 30 + [9, 99]
    rows = generate_skewed_rows(
        600, lambda rng: 1e6 + round(rng.gauss() * rng.choice(scales), 2)
    )
    rows += [("flat", START, 0.1, 1)] * 30 + [("alone", START, 3.0, 1)]
    rows += [("wild", START, value, 1) for value in (*[1.0, 1.001] * 20, 1.01, 1e15)]

    def compute_expected(group):
        inliers, iterations = [(value, weight) for _, value, weight in group], 0
        while len(inliers) > 1:
            prices = [value for value, _ in inliers]
            mean, threshold = statistics.mean(prices), 3 * statistics.stdev(prices)
            next_inliers = [
                pair for pair in inliers if abs(pair[0] - mean) <= threshold
            ]
            if next_inliers == inliers:
                break
            inliers, iterations = next_inliers, iterations + 1
        mean = pytest.approx(statistics.fmean(*zip(*inliers)), rel=1e-12)
        return len(inliers), len(group) - len(inliers), iterations, mean

    with session_setting(spark, BROADCAST_SETTING, broadcast_bytes):
        result_df = sigma_clip(make_points_df(spark, rows), ["key"], "value", "weight")
    assert values(result_df) == [
        (key, *compute_expected(group)) for key, group in group_by_key(rows).items()
    ]


def test_sigma_clip_keeps_prices_at_exactly_three_standard_deviations(spark):
    cents = [1274, *random.Random(3).sample(range(100, 10**7), 60)]
    rows = [
        (str(c), START, (c + offset) / 100, 1)
        for c in cents
        for offset in (*[0] * 17, -3, 3)
    ]
    result_df = sigma_clip(make_points_df(spark, rows), ["key"], "value", "weight")
    assert values(result_df, "num_kept", "num_removed") == [(19, 0)] * len(cents)


def test_outlier_timestamp_does_not_skew_spine_partitions(spark):
    sums_df = make_points_df(
        spark, [("a", parse_utc("1970-01-01"), 1.0), ("a", START, 1.0)]
    ).select("time", "value")
    spine_df = build_spine(
        time_bounds(sums_df, "time"), col("earliest"), col("latest"), HOUR, "hour"
    )
    for series_df in (spine_df, fill_gaps_descending(sums_df, "time", HOUR, None)):
        assert (
            get_max_partition_share(series_df)
            < 1.5 / spark.sparkContext.defaultParallelism
        )


def test_threshold_moves_sends_only_candidates_to_serial_step_on_gradual_rise(
    spark, monkeypatch
):
    candidate_dfs = []
    original_fn = moves._possible_entries
    monkeypatch.setattr(
        moves,
        "_possible_entries",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[0],
    )
    rising_df = spark.range(200_000).selectExpr(
        "'a' AS key", "id", "100 + id / 199000D AS value"
    )
    result_df = threshold_moves(
        rising_df, "key", ["id"], "value", 1.01, 0.99, chunk_rows=10_000
    )
    assert values(result_df, "id") == [(199_000,)]
    assert candidate_dfs[0].agg(F.sum(F.size("records"))).first()[0] == 1000


def test_threshold_moves_does_not_repartition_records_by_key_on_steep_rise(
    spark, monkeypatch
):
    intermediate_dfs = []
    original_fn = moves.materialize
    monkeypatch.setattr(
        moves, "materialize", lambda df: intermediate_dfs.append(df) or original_fn(df)
    )
    rising_df = spark.range(40_000).selectExpr(
        "'a' AS key", "id", "100 + id / 1000D AS value"
    )
    result_df = threshold_moves(
        rising_df, "key", ["id"], "value", 1.01, 0.99, chunk_rows=5000
    )
    expected = [0]
    for row_id in range(40_000):
        if 100 + row_id / 1000 >= (100 + expected[-1] / 1000) * 1.01:
            expected.append(row_id)
    assert values(result_df, "move_no", "id") == list(enumerate(expected))[1:]
    for step_df in (*intermediate_dfs, result_df):
        plan = step_df._jdf.queryExecution().optimizedPlan().toString()
        assert (
            "RepartitionByExpression [key#" not in plan
            or step_df is intermediate_dfs[0]
        )


@pytest.mark.parametrize("chunk_rows", [1, 37, 1_000_000])
def test_threshold_moves(spark, chunk_rows):
    rng, rows = random.Random(4), []
    for key, count, volatility in (
        ("calm", 2500, 0.0003),
        ("wild", 400, 0.01),
        ("alone", 1, 0),
    ):
        random_walk = accumulate(rng.gauss(0, volatility) for _ in range(count))
        prices = [round(100 * 2**level, 2) for level in random_walk]
        rows += [(key, START + i * SECOND, price) for i, price in enumerate(prices)]

    def generate_expected_moves(key, series):
        anchor, count = series[0][1], 0
        for time, value in series:
            if value >= anchor * 1.01 or value <= anchor * 0.99:
                count += 1
                yield key, time, value, count, anchor
                anchor = value

    series_df = make_points_df(spark, rows).drop("weight")
    result_df = threshold_moves(
        series_df, "key", ["time"], "value", 1.01, 0.99, chunk_rows
    )
    assert values(result_df) == [
        move
        for item in group_by_key(rows).items()
        for move in generate_expected_moves(*item)
    ]


@pytest.mark.parametrize("alpha", [0.001, 0.2, 0.99])
def test_ewma(spark, alpha):
    rng = random.Random(6)
    offsets = sorted(rng.sample(range(250_000), 300) + list(range(250_000, 252_500)))
    rows = [("a", START + offset * MINUTE, rng.uniform(1, 100)) for offset in offsets]
    inputs = [value for *_, value in rows]
    expected = accumulate(inputs, lambda acc, x: alpha * x + (1 - alpha) * acc)
    result_df = ewma(
        make_points_df(spark, rows), ["key"], "time", MINUTE, "value", alpha
    )
    smoothed = [value for _, value in values(result_df, "time", "smoothed")]
    assert smoothed == pytest.approx(list(expected), rel=1e-10)


@pytest.mark.parametrize("tile_series", [2, 64])
def test_correlation_matrix(spark, tile_series):
    rng = random.Random(8)
    series = {
        name: {hour: rng.random() for hour in rng.sample(range(12), rng.randint(2, 9))}
        for name in "abcdeZÄ"
    }
    series |= {"flat": dict.fromkeys(range(12), 0.1), "apart": {99: 1.0}}

    def generate_expected_pairs():
        for a, b in combinations(sorted(series), 2):
            common_hours = sorted(series[a].keys() & series[b].keys())
            x, y = ([series[name][hour] for hour in common_hours] for name in (a, b))
            if len(common_hours) >= 3 and "flat" not in (a, b):
                yield a, b, len(common_hours), pytest.approx(
                    statistics.correlation(x, y)
                )
            elif common_hours:
                yield a, b, len(common_hours), None

    rows = [
        (name, None, value, hour)
        for name in series
        for hour, value in series[name].items()
    ]
    result_df = correlation_matrix(
        make_points_df(spark, rows), "key", "weight", "value", tile_series
    )
    assert values(result_df) == list(generate_expected_pairs())
