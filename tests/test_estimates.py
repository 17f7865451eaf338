"""Test error bounds of approximate queries and model performance on held-out data."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import parse_utc, make_df, run_sql, make_tick, values
from tickloom.catalog import QUERIES
from tickloom.functions.clock import DAY, MINUTE, time_literal
from tickloom.functions.trades import IS_TRADE
from tickloom.learning import forecast, regimes, sides
from tickloom.plain_sql import plain_sql
from tickloom.sources.capture import read_table

TRADES = f"""(
    SELECT *, time::DATE AS day, date_trunc('hour', time) AS hour FROM ticker WHERE {IS_TRADE}
)"""


@pytest.fixture(params=["sample_capture", "odd_capture"])
def capture(request) -> str:
    return request.getfixturevalue(request.param)


def assert_all_hold(spark, capture: str, query_name: str, sql: str) -> None:
    """Assert that ``sql`` over the ``result`` table returns rows, all with ``holds`` true."""
    checks = run_sql(
        capture, sql, result=QUERIES[query_name](spark, capture).toArrow()
    ).to_pylist()
    assert checks
    assert [row for row in checks if not row["holds"]] == []


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not plain_sql(query)]
)
def test_empty_capture_returns_no_rows(spark, empty_capture, name):
    assert QUERIES[name](spark, empty_capture).isEmpty()


def test_size_quantiles_are_within_rank_error(spark, capture):
    within_rank_error = " AND ".join(
        f"avg((last_size < p{q})::INT) <= {q / 100} + 0.005"
        f" AND avg((last_size <= p{q})::INT) >= {q / 100} - 0.005"
        for q in (50, 90, 99)
    )
    sql = f"""
        SELECT product_id, day, count(last_size) = max(num_trades) AND {within_rank_error} AS holds
        FROM {TRADES} FULL JOIN result USING (product_id, day)
        GROUP BY product_id, day"""
    assert_all_hold(spark, capture, "approx_trade_size_quantiles", sql)


def test_weighted_median_splits_volume_in_half(spark, capture):
    sql = f"""
        SELECT product_id, hour,
            count(last_size) = max(num_trades)
            AND abs(sum(last_size) / max(total_volume) - 1) < 1e-9
            AND weighted_avg((price < median_price)::INT, last_size) <= 0.5 + 1e-9
            AND weighted_avg((price <= median_price)::INT, last_size) >= 0.5 - 1e-9 AS holds
        FROM {TRADES} FULL JOIN result USING (product_id, hour)
        GROUP BY product_id, hour"""
    assert_all_hold(spark, capture, "approx_weighted_median_price", sql)


def test_busy_price_levels_have_at_least_half_a_percent_of_trades(spark, capture):
    sql = f"""
        WITH busy AS (
            SELECT product_id, price, count(*) AS n, sum(n) OVER (PARTITION BY product_id) AS total
            FROM {TRADES}
            GROUP BY product_id, price
            QUALIFY 200 * n >= total
        )
        SELECT product_id, price, n = level_trades AND total = product_trades AS holds
        FROM busy FULL JOIN result USING (product_id, price)"""
    assert_all_hold(spark, capture, "approx_busy_price_levels", sql)


def test_distinct_trade_estimate_is_within_tolerance(spark, capture):
    sql = """
        WITH exact AS (
            SELECT grain, date_trunc(grain, time) AS period_start, count(*) AS n,
                count(DISTINCT (product_id, trade_id)) AS trades
            FROM ticker, unnest(['hour', 'day']) AS grains(grain)
            WHERE product_id IS NOT NULL AND trade_id IS NOT NULL AND time IS NOT NULL
            GROUP BY ALL
        )
        SELECT *, n = num_rows AND abs(distinct_trades - trades) <= greatest(0.03 * trades, 2) holds
        FROM exact FULL JOIN result USING (grain, period_start)"""
    assert_all_hold(spark, capture, "approx_distinct_trades", sql)


def test_forecast_error_is_within_tolerance_of_naive_baseline(spark, capture):
    sql = """
        WITH counts AS (
            SELECT product_id AS id, date_trunc('hour', time) AS start, count(*) AS n
            FROM ticker WHERE last_size > 0 GROUP BY ALL
        )
        SELECT sqrt(sum((forecast - actual) ** 2) / sum((previous - actual) ** 2)) AS error_ratio,
            error_ratio <= 1.05 AND bool_or(forecast <> previous) AND min(forecast) >= 0
            AND bool_and(actual = coalesce(own.n, 0) AND previous = coalesce(prior.n, 0))
            AND count(*) = 24 * (SELECT count(*) FROM products)
            AND max(hour) + INTERVAL 1 HOUR = (SELECT date_trunc('hour', max(time)) FROM ticker)
            AS holds
        FROM result
        LEFT JOIN counts AS own ON own.id = product_id AND own.start = hour
        LEFT JOIN counts AS prior
            ON prior.id = product_id AND prior.start = hour - INTERVAL 1 HOUR"""
    assert_all_hold(spark, capture, "trade_count_forecast", sql)


def test_forecast_has_no_lookahead_bias(spark, sample_capture):
    ticker_df, products_df = (
        read_table(spark, sample_capture, t) for t in ("ticker", "products")
    )
    cutoff = time_literal(parse_utc("2024-02-29 15:00"))
    future_duplicated_df = ticker_df.union(ticker_df.filter(col("time") >= cutoff))

    def collect_early_forecasts(df):
        early_df = forecast.forecast_counts(df, products_df).filter(
            col("hour") <= cutoff
        )
        return values(early_df, "product_id", "hour", "forecast")

    assert (
        collect_early_forecasts(ticker_df)
        == collect_early_forecasts(future_duplicated_df)
        != []
    )


def test_side_model_accuracy_is_within_tolerance_of_quote_rule(spark, capture):
    sql = """
        WITH rule AS (
            SELECT count(*) AS n,
                avg((side = if(price > (best_bid + best_ask) / 2, 'buy', 'sell'))::INT)
                    FILTER (side IN ('buy', 'sell')) AS accuracy
            FROM ticker
            WHERE product_id IS NOT NULL AND price > 0 AND 0 < best_bid AND best_bid <= best_ask
                AND time > (SELECT max(time) - INTERVAL 24 HOUR FROM ticker)
        )
        SELECT avg((side = predicted_side)::INT) FILTER (side IN ('buy', 'sell')) AS reached,
            reached >= max(accuracy) - 0.03 AND count(*) = max(n)
            AND bool_and(buy_probability BETWEEN 0 AND 1)
            AND bool_and((buy_probability >= 0.5) = (predicted_side = 'buy')) AS holds
        FROM result, rule"""
    assert_all_hold(spark, capture, "trade_side_model", sql)


def make_quoted_trade(time: datetime, price: float, side: str) -> dict:
    return make_tick(str(time), price, side=side, best_bid=99.9, best_ask=100.1)


def test_side_model_learns_maker_side_convention(spark):
    now = parse_utc("09:00")
    maker_sides = {99.9: "buy", 100.1: "sell"}
    lags = [i * MINUTE for i in range(500)]
    training_rows = [
        make_quoted_trade(now - DAY - lag, *x)
        for lag in lags[:50]
        for x in maker_sides.items()
    ]
    # Neither the holdout labels nor duplicate training rows should influence the model.
    holdout_rows = [make_quoted_trade(now - lag, 99.9, "sell") for lag in lags]
    holdout_rows += [make_quoted_trade(now - lag, 100.1, "buy") for lag in lags]
    duplicates = [make_quoted_trade(now - DAY, 100.1, "buy")] * 1000
    predictions_df = sides.predict_recent_sides(
        make_df(spark, training_rows + holdout_rows + duplicates)
    )
    assert set(values(predictions_df, "price", "predicted_side")) == set(
        maker_sides.items()
    )


def test_regime_k_means_converges_and_is_deterministic(spark, capture):
    ticker_df = read_table(spark, capture, "ticker")
    result_df = regimes.cluster_regimes(ticker_df)
    rows = np.array(values(result_df, "cluster", *regimes.FEATURES))
    labels, features = rows[:, 0], rows[:, 1:]
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [standardized[labels == label].mean(axis=0) for label in range(4)]
    )
    nearest_labels = np.linalg.norm(standardized[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_labels == labels).mean() >= 0.99

    columns = ("product_id", "hour", "cluster")
    assert values(
        regimes.cluster_regimes(ticker_df.repartition(7)), *columns
    ) == values(result_df, *columns)


def test_regime_features(spark, capture):
    sql = """
        SELECT product_id, hour,
            abs(ln(count(time)) - max(log_trades)) < 1e-9
            AND abs(ln(avg((best_ask - best_bid) / best_ask)) - max(log_spread)) < 1e-9
            AND abs(count(*) FILTER (side = 'buy') / count(*) - max(buy_share)) < 1e-9 AS holds
        FROM (
            SELECT *, date_trunc('hour', time) AS hour FROM ticker
            WHERE product_id IS NOT NULL AND time IS NOT NULL AND last_size > 0
                AND 0 < best_bid AND best_bid < best_ask
        ) FULL JOIN result USING (product_id, hour)
        GROUP BY product_id, hour"""
    assert_all_hold(spark, capture, "market_regime_clusters", sql)


@pytest.mark.parametrize("distinct_points", [1, 3, 4])
def test_cluster_count_matches_distinct_points_up_to_k(spark, distinct_points):
    asks = [2.0] * 300 + [2.0 + i for i in range(distinct_points)]
    rows = [
        make_tick(
            str(parse_utc("00:00") + timedelta(hours=hour)), best_bid=1.0, best_ask=ask
        )
        for hour, ask in enumerate(asks)
    ]
    assert (
        len(set(values(regimes.cluster_regimes(make_df(spark, rows)), "cluster")))
        == distinct_points
    )


def test_clustering_raises_when_not_converged(spark, sample_capture):
    with pytest.raises(RuntimeError, match="did not settle"):
        regimes.cluster_regimes(
            read_table(spark, sample_capture, "ticker"), max_iterations=1
        )
