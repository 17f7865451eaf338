"""Home currency conversion for comparing products across currencies."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from tickloom.functions.clock import HOUR, day_of
from tickloom.functions.trades import (
    HOME_CURRENCY,
    IS_TRADE,
    TRADE_ORDER,
    trade_sums,
    vwap,
)
from tickloom.market.vwap import interval_vwap
from tickloom.operators.joins import join_summary
from tickloom.operators.running import RunningAggregate, time_axis, running_totals
from tickloom.storage.scratch import materialize


def home_currency_turnover(
    ticker: DataFrame, products: DataFrame, home_currency: str = HOME_CURRENCY
) -> DataFrame:
    """Compute each listed product's daily turnover in ``home_currency`` using as-of exchange rates.

    A trade's rate is the latest price of its quote currency in ``home_currency`` at or before the
    trade. Trades with no rate yet are counted as unpriced. Each currency's rates and the trades
    that need them are merged into one timeline; all other trades are summed directly.
    """
    is_home_quote = col("quote_currency") == home_currency
    foreign_currencies = products.filter(~is_home_quote).selectExpr(
        "quote_currency AS currency", "true AS needed"
    )
    currency = when(is_home_quote, col("base_currency")).otherwise(
        col("quote_currency")
    )
    product_currencies = products.select(
        "product_id", is_home_quote.alias("at_home"), currency.alias("currency")
    )
    trades = join_summary(
        ticker.filter(IS_TRADE).selectExpr(
            "product_id", *TRADE_ORDER, "price * last_size turnover"
        ),
        product_currencies.join(foreign_currencies.distinct(), "currency", "left"),
        ["product_id"],
    )

    timeline = running_totals(
        trades.filter("needed"),
        keys=["currency"],
        axis=time_axis("time"),
        totals={
            "rate": RunningAggregate("max", when(col("at_home"), struct(*TRADE_ORDER)))
        },
        at_point=[count("*").alias("trades"), F.sum("turnover").alias("turnover")],
        split_by=["product_id", "at_home"],
    )
    converted = timeline.filter("NOT at_home").selectExpr(
        "product_id", "time", "trades", "turnover * rate.price AS turnover"
    )
    home_quoted = trades.filter("at_home").selectExpr(
        "product_id", "time", "1L AS trades", "turnover"
    )
    return (
        converted.unionByName(home_quoted)
        .groupBy("product_id", day_of("time").alias("day"))
        .agg(
            expr("sum(trades) AS num_trades"),
            expr("sum(if(turnover IS NULL, trades, 0)) AS num_unpriced"),
            expr("sum(turnover) AS home_turnover"),
        )
    )


def cross_rates(
    ticker: DataFrame, products: DataFrame, home_currency: str = HOME_CURRENCY
) -> DataFrame:
    """Compare each cross pair's hourly VWAP with the rate implied by its ``home_currency`` legs."""
    hourly_vwap = interval_vwap(ticker, HOUR, "hour")
    cross_pairs = products.filter(col("quote_currency") != home_currency).select(
        "product_id",
        concat("base_currency", lit(f"-{home_currency}")).alias("base_leg"),
        concat("quote_currency", lit(f"-{home_currency}")).alias("quote_leg"),
    )
    return (
        cross_pairs.join(
            hourly_vwap.toDF("product_id", "hour", "direct_vwap"), "product_id"
        )
        .join(hourly_vwap.toDF("base_leg", "hour", "base_vwap"), ["base_leg", "hour"])
        .join(
            hourly_vwap.toDF("quote_leg", "hour", "quote_vwap"), ["quote_leg", "hour"]
        )
        .withColumn("implied_vwap", try_divide("base_vwap", "quote_vwap"))
        .select("product_id", "hour", "direct_vwap", "implied_vwap")
        .withColumn("ratio", try_divide("direct_vwap", "implied_vwap"))
    )


def home_currency_values(
    ticker: DataFrame, products: DataFrame, home_currency: str = HOME_CURRENCY
) -> DataFrame:
    """Value each listed currency in ``home_currency`` via the shortest path of traded products.

    A product's rate is the VWAP of all its trades. Ties between paths are broken by the smallest
    product ID. A breadth-first search runs from ``home_currency``, one join per hop, until the
    frontier is empty. Unreachable currencies get nulls.
    """
    trade_totals = ticker.filter(IS_TRADE).groupBy("product_id").agg(*trade_sums())
    edges = materialize(
        products.join(
            trade_totals.select("product_id", vwap().alias("rate")), "product_id"
        ).selectExpr(
            "product_id",
            "rate",
            "stack(2, base_currency, quote_currency, true, quote_currency, base_currency, false)"
            " AS (currency, neighbour, is_base)",
        )
    )
    listed_currencies = products.selectExpr(
        "explode(array(base_currency, quote_currency)) AS currency"
    )
    currencies = materialize(listed_currencies.distinct())
    frontier = currencies.filter(col("currency") == home_currency).selectExpr(
        "currency", "0 AS hops", "string(NULL) AS via_product", "1D AS home_value"
    )
    value_sql = "if(is_base, home_value * rate, try_divide(home_value, rate))"
    bfs_levels = []
    while not frontier.isEmpty():
        bfs_levels.append(frontier)
        # Edges are bidirectional, so any visited neighbour is in one of the last two BFS levels.
        visited = reduce(DataFrame.union, bfs_levels[-2:]).select("currency")
        frontier = materialize(
            edges.join(frontier.withColumnRenamed("currency", "neighbour"), "neighbour")
            .join(visited, "currency", "left_anti")
            .groupBy("currency", expr("hops + 1 AS hops"))
            .agg(
                expr("min(product_id) AS via_product"),
                expr(f"min_by({value_sql}, product_id) AS home_value"),
            )
        )
    return currencies.join(
        reduce(DataFrame.union, bfs_levels, frontier), "currency", "left"
    )
