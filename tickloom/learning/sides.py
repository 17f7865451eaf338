"""Classify a trade's side from its price relative to the quotes.

The model is the observed share of buys for each of a few feature combinations, so it is fitted in
a single pass over any number of trades. Combinations with little history are smoothed towards the
quote rule (a price above the mid is a buy), which only statistically significant evidence overrides.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    signum,
    sqrt,
    when,
    zeroifnull,
)

from tickloom.functions.clock import DAY, MINUTE, bucket
from tickloom.functions.trades import IS_QUOTE, SIDES, mid_price
from tickloom.operators.spine import resolve_now

# The prior's pseudo-count, and the probability it assigns to the quote rule's side.
PRIOR_VOTES = 20
PRIOR_CONFIDENCE = 0.75
# Overriding the quote rule requires a majority of more than this many standard errors. Otherwise,
# the probability of the rule's side is clamped to at least 0.5 plus the margin.
Z_SCORE_THRESHOLD = 3
MIN_PROBABILITY_MARGIN = 0.01
# Beyond this relative distance from the mid, a price is more likely a bad tick than a side signal.
FAR_FROM_MID_THRESHOLD = 0.01

_QUOTE_FEATURES = ["versus_bid", "versus_mid", "versus_ask", "far"]


def _with_quote_features(ticker: DataFrame) -> DataFrame:
    price = col("price")
    features = [
        *(
            signum(price - level)
            for level in (col("best_bid"), mid_price(), col("best_ask"))
        ),
        F.abs(price - mid_price()) > FAR_FROM_MID_THRESHOLD * mid_price(),
    ]
    return ticker.filter(f"{IS_QUOTE} AND price > 0").withColumns(
        dict(zip(_QUOTE_FEATURES, features))
    )


def _buy_probability() -> Column:
    buys = zeroifnull("buys")
    votes = zeroifnull("votes")
    above_mid = col("versus_mid") > 0
    prior = when(above_mid, PRIOR_CONFIDENCE).otherwise(1 - PRIOR_CONFIDENCE)
    posterior = (buys + PRIOR_VOTES * prior) / (votes + PRIOR_VOTES)
    return (
        when(F.abs(2 * buys - votes) > Z_SCORE_THRESHOLD * sqrt(votes), posterior)
        .when(above_mid, greatest(posterior, lit(0.5 + MIN_PROBABILITY_MARGIN)))
        .otherwise(least(posterior, lit(0.5 - MIN_PROBABILITY_MARGIN)))
    )


def fit_sides(ticker: DataFrame) -> DataFrame:
    """Fit the model: total weight (``votes``) and buy weight (``buys``) per feature combination.

    Only trades with a valid side are used. Within a combination, trades with the same product and
    minute share a total weight of one. They often come from a single order or a redelivered
    message, and must not dominate the training data.
    """
    return (
        _with_quote_features(ticker)
        .filter(col("side").isin(*SIDES))
        .groupBy(*_QUOTE_FEATURES, "product_id", bucket("time", MINUTE))
        # Cast to decimal so the total does not depend on summation order.
        .agg(expr("cast(avg(int(side = 'buy')) AS decimal(7, 6)) AS vote"))
        .groupBy(*_QUOTE_FEATURES)
        .agg(expr("count(*) AS votes"), expr("double(sum(vote)) AS buys"))
    )


def predict_sides(ticker: DataFrame, model: DataFrame) -> DataFrame:
    """Return ticks with a valid price and quotes, plus ``buy_probability`` and ``predicted_side``."""
    # Safe to broadcast: three signs and a boolean give the model at most 54 rows.
    joined = _with_quote_features(ticker).join(
        broadcast(model), _QUOTE_FEATURES, "left"
    )
    return joined.select(
        *ticker.columns, _buy_probability().alias("buy_probability")
    ).selectExpr("*", "if(buy_probability >= 0.5, 'buy', 'sell') AS predicted_side")


def predict_recent_sides(
    ticker: DataFrame, as_of: datetime | None = None, scoring_period: timedelta = DAY
) -> DataFrame:
    """Predict trade sides in the last ``scoring_period`` with a model fitted on earlier trades."""
    is_holdout = col("time") > resolve_now(ticker, as_of) - scoring_period
    return predict_sides(
        ticker.filter(is_holdout), fit_sides(ticker.filter(~is_holdout))
    ).select(
        "product_id",
        "trade_id",
        "time",
        "price",
        "side",
        "buy_probability",
        "predicted_side",
    )
