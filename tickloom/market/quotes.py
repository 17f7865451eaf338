"""Best bid and ask analytics: time-weighted averages, effective spreads and markouts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from tickloom.functions.clock import HOUR, MICROSECOND, bucket, day_of, micros_between
from tickloom.functions.trades import (
    HAS_PRODUCT_AND_TIME,
    HAS_POSITIVE_PRICE_AND_SIZE,
    IS_QUOTE,
    HAS_VALID_BID_ASK,
    IS_TRADE,
    SIDES,
    mid_price,
)
from tickloom.operators.running import RunningAggregate, time_axis, running_totals

# Tie-breaker for quotes with the same product and timestamp: keep the maximum by these columns.
_QUOTE_ORDER = ("sequence", "best_bid", "best_ask")


def time_weighted_mid_and_spread(
    ticker: DataFrame, width: timedelta = HOUR
) -> DataFrame:
    """Compute the mean mid price and spread per product and hour, weighted by quote duration.

    A quote is valid until the product's next quote and may span any number of hours.
    """
    quotes = running_totals(
        ticker.filter(IS_QUOTE),
        keys=["product_id"],
        axis=time_axis("time"),
        totals={"until": RunningAggregate("min", "time", "after")},
        at_point=[F.max(struct(*_QUOTE_ORDER)).alias("quote")],
    ).filter("until IS NOT NULL")
    hours = sequence("first_hour", col("until") - MICROSECOND, lit(width))
    duration_us = micros_between(
        greatest("time", "hour"), least("until", col("hour") + width)
    )
    return (
        quotes.select("*", "quote.*", bucket("time", width).alias("first_hour"))
        .withColumn("hour", explode(hours))
        .withColumns({"held": duration_us, "mid": mid_price()})
        .groupBy("product_id", "hour")
        .agg(
            expr("sum(held) AS covered_us"),
            expr("sum(held * mid) / sum(held) AS mean_mid"),
            expr("sum(held * (best_ask - best_bid)) / sum(held) AS mean_spread"),
        )
    )


def markouts(ticker: DataFrame, horizon_minutes: Sequence[int] = (1, 5)) -> DataFrame:
    """Compute the size-weighted ratio of future mid to trade price per product, side and horizon.

    Each trade is marked against the latest subsequent quote within the horizon. Trades are shifted
    forward by the horizon and merged into the quote timeline to avoid a range join.
    """
    # Horizon 0 represents the tick's quote, so a single scan produces both quote and trade events.
    trade_condition = f"{HAS_POSITIVE_PRICE_AND_SIZE} AND side IN {SIDES}"
    events = (
        ticker.filter(HAS_PRODUCT_AND_TIME)
        .withColumn("horizon_minutes", explode(lit([0, *horizon_minutes])))
        .filter(f"if(horizon_minutes = 0, {HAS_VALID_BID_ASK}, {trade_condition})")
        .selectExpr(
            "product_id",
            "horizon_minutes",
            "time + horizon_minutes * INTERVAL 1 MINUTE AS at",
            f"if(horizon_minutes = 0, struct(time, {', '.join(_QUOTE_ORDER)}), NULL) AS quote",
            "if(horizon_minutes = 0, NULL, side) AS side",
            "last_size",
            "if(horizon_minutes = 0, NULL, last_size / price) AS size_per_price",
        )
    )
    timeline = running_totals(
        events,
        keys=["product_id"],
        axis=time_axis("at"),
        totals={"mark": RunningAggregate("max", "quote")},
        at_point=[
            expr("count(*) AS trades"),
            expr("sum(last_size) AS size"),
            expr("sum(size_per_price) AS size_per_price"),
        ],
        split_by=["side", "horizon_minutes"],
    )
    horizon_filter = "FILTER (WHERE time > at - horizon_minutes * INTERVAL 1 MINUTE)"
    return (
        timeline.filter("side IS NOT NULL")
        .select("*", "mark.*")
        .withColumn("mid", mid_price())
        .groupBy("product_id", "side", "horizon_minutes")
        .agg(
            expr("sum(trades) AS num_trades"),
            expr(f"coalesce(sum(trades) {horizon_filter}, 0) AS num_marked"),
            expr(
                f"sum(mid * size_per_price) {horizon_filter} / sum(size) {horizon_filter} AS mean_ratio"
            ),
        )
    )


def effective_spreads(ticker: DataFrame) -> DataFrame:
    """Compute effective and quoted spreads in basis points per product and day.

    ``quoted_bps`` is the bid-ask spread and ``effective_bps`` is twice the absolute difference
    between trade price and mid. Both are relative to the mid and weighted by size.
    ``num_outside`` counts trades priced outside the best bid and ask.
    """
    return (
        ticker.filter(f"{IS_TRADE} AND {HAS_VALID_BID_ASK}")
        .withColumn("mid", mid_price())
        .groupBy("product_id", day_of("time").alias("day"))
        .agg(
            expr("count(*) AS num_trades"),
            expr("count_if(price NOT BETWEEN best_bid AND best_ask) AS num_outside"),
            _mean_bps("best_ask - best_bid").alias("quoted_bps"),
            _mean_bps("2 * abs(price - mid)").alias("effective_bps"),
        )
    )


def _mean_bps(spread_expr: str) -> Column:
    return expr(f"10000 * sum(last_size * ({spread_expr}) / mid) / sum(last_size)")
