"""Price impact: the effect of trade imbalance (buys minus sells) on the mid price."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from tickloom.functions.clock import FIVE_MINUTES, bucket
from tickloom.functions.trades import IS_QUOTE, SIDES, mid_price

# Slopes of smaller magnitude are floating-point noise and are reported as zero.
_MIN_SLOPE = 1e-12


def fit_price_impact(
    ticker: DataFrame, width: timedelta = FIVE_MINUTES, min_points: int = 5
) -> DataFrame:
    """Fit a per-product linear regression of each interval's mid-price ratio on its trade imbalance.

    The ratio is the closing mid divided by the opening mid, for intervals with at least two distinct
    timestamps. Products with fewer than ``min_points`` such intervals, or with a constant imbalance,
    are excluded.
    """
    intervals = (
        ticker.filter(f"{IS_QUOTE} AND last_size > 0")
        .filter(col("side").isin(*SIDES))
        .withColumn("quote", struct("time", "sequence", mid_price().alias("mid")))
        .groupBy("product_id", bucket("time", width))
        .agg(
            expr("sum(if(side = 'buy', 1, -1)) AS balance"),
            expr("min(quote) AS opening"),
            expr("max(quote) AS closing"),
        )
    )
    slope = regr_slope("ratio", "balance")
    return (
        intervals.filter("opening.time < closing.time")
        .withColumn("ratio", expr("closing.mid / opening.mid"))
        .groupBy("product_id")
        .agg(
            count("*").alias("num_points"),
            when(F.abs(slope) < _MIN_SLOPE, 0.0).otherwise(slope).alias("slope"),
            regr_intercept("ratio", "balance").alias("intercept"),
            expr("min(balance) < max(balance) AS varies"),
        )
        .filter(col("varies") & (col("num_points") >= min_points))
        .drop("varies")
    )
