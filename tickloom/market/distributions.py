"""Trade size and price distributions."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from tickloom.functions.clock import HOUR, bucket, day_of
from tickloom.functions.trades import IS_TRADE
from tickloom.operators.joins import join_summary
from tickloom.operators.quantiles import exact_quantiles
from tickloom.storage.scratch import materialize

SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def size_quantiles(ticker: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate median and tail trade size quantiles per product and day with mergeable sketches."""
    quantiles = percentile_approx(
        "last_size", [*SIZE_QUANTILES.values()], round(1 / rank_error)
    )
    return (
        ticker.filter(IS_TRADE)
        .groupBy("product_id", day_of("time").alias("day"))
        .agg(
            count("*").alias("num_trades"),
            *(quantiles[i].alias(name) for i, name in enumerate(SIZE_QUANTILES)),
        )
    )


def frequent_price_levels(
    ticker: DataFrame, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return the price levels that account for at least ``min_share`` of their product's trades.

    Prices lie on a tick grid, so counting them exactly costs no more than a sketch would.
    """
    by_price = ticker.filter(IS_TRADE).groupBy("product_id", "price")
    level_counts = materialize(by_price.agg(count("*").alias("level_trades")))
    totals = level_counts.groupBy("product_id").agg(
        F.sum("level_trades").alias("product_trades")
    )
    return join_summary(level_counts, totals, ["product_id"]).filter(
        col("level_trades") * min_share.denominator
        >= col("product_trades") * min_share.numerator
    )


def weighted_median_price(ticker: DataFrame) -> DataFrame:
    """Compute each product's hourly volume-weighted median price, which is robust to bad ticks."""
    keys = ["product_id", "hour"]
    trades = ticker.filter(IS_TRADE).withColumn("hour", bucket("time", HOUR))
    medians = exact_quantiles(
        trades, keys, "price", {"median_price": Fraction(1, 2)}, "last_size"
    )
    return medians.selectExpr(
        *keys, "num_rows AS num_trades", "total_weight AS total_volume", "median_price"
    )
