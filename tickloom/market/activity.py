"""Market activity: largest trades, most active products, price moves and return correlations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    lag,
    log,
    row_number,
    try_divide,
    when,
)

from tickloom.functions.clock import DAY, HOUR, day_of
from tickloom.functions.trades import IS_TRADE, TRADE_ORDER
from tickloom.market.vwap import interval_vwap
from tickloom.operators.correlation import correlation_matrix
from tickloom.operators.moves import threshold_moves
from tickloom.operators.spine import resolve_now


def largest_trades(ticker: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` trades by notional value per product and day.

    Spark applies the limit in each task before the shuffle, so a high-volume day is never shuffled
    in full to one task.
    """
    rank_window = Window.partitionBy("product_id", "day").orderBy(
        desc("notional"), "time", asc_nulls_last("trade_id"), "price", "last_size"
    )
    return (
        ticker.filter(IS_TRADE)
        .withColumns({"day": day_of("time"), "notional": expr("price * last_size")})
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "product_id",
            "day",
            "place",
            "trade_id",
            "time",
            "price",
            "last_size",
            "notional",
        )
    )


def market_movers(
    ticker: DataFrame,
    products: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Compare each listed product's activity and VWAP over ``lookback`` with the prior period."""
    now = resolve_now(ticker, as_of)
    time = col("time")
    period_totals = (
        ticker.filter(IS_TRADE)
        .filter((time > now - 2 * lookback) & (time <= now))
        .withColumns(
            {"recent": time > now - lookback, "notional": expr("price * last_size")}
        )
        .groupBy("product_id")
        .agg(
            expr("count_if(recent) AS num_trades"),
            expr("count_if(NOT recent) AS prior_trades"),
            expr("sum(notional) FILTER (WHERE recent) AS turnover"),
            expr("sum(last_size) FILTER (WHERE recent) AS volume"),
            expr("sum(notional) FILTER (WHERE NOT recent) AS prior_turnover"),
            expr("sum(last_size) FILTER (WHERE NOT recent) AS prior_volume"),
        )
    )
    # Both window functions process at most one row per listed product.
    return products.join(
        period_totals.filter("num_trades > 0"), "product_id"
    ).selectExpr(
        "product_id",
        "quote_currency",
        "num_trades",
        "prior_trades",
        "turnover",
        "try_divide(turnover, sum(turnover) OVER (PARTITION BY quote_currency)) AS turnover_share",
        "turnover / volume AS vwap",
        "try_divide(turnover / volume, prior_turnover / prior_volume) AS vwap_ratio",
        "rank() OVER (ORDER BY num_trades DESC) AS activity_rank",
    )


def price_moves(
    ticker: DataFrame, up_factor: float = 1.01, down_factor: float = 0.99
) -> DataFrame:
    """Emit an event when the price moves by either factor, then reset the anchor to that price."""
    trades = ticker.filter(IS_TRADE).select("product_id", *TRADE_ORDER)
    return threshold_moves(
        trades, "product_id", TRADE_ORDER, "price", up_factor, down_factor
    ).selectExpr(
        "product_id",
        "move_no AS event_no",
        "time",
        "price",
        "anchor AS anchor_price",
        "if(price > anchor, 'up', 'down') AS direction",
    )


def return_correlation(ticker: DataFrame) -> DataFrame:
    """Correlate hourly VWAP log returns for each pair of products over their overlapping hours."""
    window = Window.partitionBy("product_id").orderBy("hour")
    is_consecutive = lag("hour").over(window) + HOUR == col("hour")
    log_return = log(try_divide("vwap", lag("vwap").over(window)))
    returns = (
        interval_vwap(ticker, HOUR, "hour")
        .withColumn("move", when(is_consecutive, log_return))
        .filter("move IS NOT NULL")
    )
    matrix = correlation_matrix(returns, "product_id", "hour", "move")
    return matrix.toDF("product_a", "product_b", "num_hours", "correlation")
