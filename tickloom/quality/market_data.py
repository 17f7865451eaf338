"""Market data checks for product ids, invalid values, price spikes and trailing totals."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, posexplode, when

from tickloom.functions.clock import DAY, HOUR, bucket
from tickloom.functions.trades import IS_TRADE, PRODUCT_ID_PATTERN
from tickloom.operators.joins import join_summary
from tickloom.operators.quantiles import exact_quantiles
from tickloom.operators.running import RunningAggregate, time_axis, running_totals

# Maps each rule name to the SQL predicate that identifies a violation.
MARKET_RULES = {
    "bad_price": "price <= 0",
    "bad_size": "last_size <= 0",
    "crossed_quote": "best_bid > best_ask",
    "outside_range": "price < low_24h OR price > high_24h",
    "volume_order": "volume_24h > volume_30d",
}


def invalid_product_ids(ticker_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the stored product ids that are ``malformed``, or well formed but ``unlisted``."""
    id_counts_df = (
        ticker_df.filter("product_id IS NOT NULL").groupBy("product_id").count()
    )
    listed_df = products_df.selectExpr("product_id", "true AS listed")
    problem = when(~col("product_id").rlike(PRODUCT_ID_PATTERN), "malformed").when(
        col("listed").isNull(), "unlisted"
    )
    return (
        id_counts_df.join(listed_df, "product_id", "left")
        .select("product_id", problem.alias("problem"), col("count").alias("num_rows"))
        .filter("problem IS NOT NULL")
    )


def market_rule_violations(ticker_df: DataFrame) -> DataFrame:
    """Count the ticks that violate each of the :data:`MARKET_RULES`, per product."""
    counts = [
        expr(f"count_if({predicate}) AS {rule}")
        for rule, predicate in MARKET_RULES.items()
    ]
    return (
        ticker_df.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(count("*").alias("num_rows"), *counts)
        .unpivot(["product_id", "num_rows"], list(MARKET_RULES), "rule", "num_broken")
        .filter("num_broken > 0")
        .select("product_id", "rule", "num_broken", "num_rows")
    )


def spikes(
    ticker_df: DataFrame, min_ratio: float = 0.95, max_ratio: float = 1.05
) -> DataFrame:
    """Return trades whose price is an outlier relative to their product's exact hourly median.

    An outlier is priced below ``min_ratio`` or above ``max_ratio`` times the median.
    """
    keys = ["product_id", "hour"]
    trades_df = ticker_df.filter(IS_TRADE).select(
        "product_id", "trade_id", "time", "price", bucket("time", HOUR).alias("hour")
    )
    medians_df = exact_quantiles(
        trades_df, keys, "price", {"median_price": Fraction(1, 2)}
    )
    median = col("median_price")
    return (
        join_summary(trades_df, medians_df, keys, counted_by="num_rows")
        .filter(~col("price").between(min_ratio * median, max_ratio * median))
        .select("product_id", "trade_id", "time", "price", "median_price")
    )


def trailing_audit(ticker_df: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Compute trailing volume, low and high per trade time, alongside exchange-reported volume.

    Timestamps less than ``lookback`` after the first stored trade are excluded because their
    window is incomplete.

    Time is split into buckets of length ``lookback``, so each window consists of a prefix of the
    current bucket and a suffix of the previous one. Each trade is copied one bucket forward (the
    ``echo`` rows). The window at a timestamp then combines that bucket's original rows up to the
    timestamp with its shifted copies after it. This uses two running aggregates instead of a
    sliding window frame, and avoids the precision loss of subtracting cumulative sums.
    """
    trades_df = ticker_df.filter(IS_TRADE)
    exploded_df = (
        trades_df.select(
            "*", posexplode(array("time", col("time") + lookback)).alias("echo", "at")
        )
        .withColumn("lap", bucket("at", lookback))
        .withColumn("own", col("echo") == 0)
    )
    metrics = {
        "volume": ("sum", "last_size"),
        "low": ("min", "price"),
        "high": ("max", "price"),
    }
    running_aggs = {}
    for name, (agg_func, column) in metrics.items():
        running_aggs[name] = RunningAggregate(
            agg_func, expr(f"if(own, {column}, NULL)")
        )
        running_aggs[f"echoed_{name}"] = RunningAggregate(
            agg_func, expr(f"if(own, NULL, {column})"), "after"
        )
    timestamp_aggs = [
        expr("bool_or(own) AS traded"),
        expr("max(volume_24h) FILTER (WHERE own) AS reported_volume"),
    ]
    keys = ["product_id", "lap"]
    return (
        running_totals(
            exploded_df,
            keys,
            time_axis("at"),
            running_aggs,
            timestamp_aggs,
            origin="first",
        )
        .filter(when(col("traded"), col("at") >= col("first") + lookback))
        .selectExpr(
            "product_id",
            "at AS time",
            "volume + coalesce(echoed_volume, 0) AS seen_volume",
            "least(low, echoed_low) AS seen_low",
            "greatest(high, echoed_high) AS seen_high",
            "reported_volume",
        )
        .selectExpr(
            "*",
            "if(reported_volume > 0, seen_volume / reported_volume, NULL) AS coverage",
        )
    )
