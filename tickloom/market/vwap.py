"""Per-product VWAP: forward-filled, running, smoothed and clipped, plus revisions and slippage.

Windows partitioned by product only run over interval aggregates, so partition size depends on the
time range rather than the number of trades.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit, try_divide, when

from tickloom.functions.clock import DAY, FIVE_MINUTES, HOUR, bucket, day_of
from tickloom.functions.trades import IS_TRADE, SIDES, trade_sums, vwap
from tickloom.operators.clipping import sigma_clip
from tickloom.operators.rollup import product_sums, roll_up
from tickloom.operators.running import RunningAggregate, time_axis, running_totals
from tickloom.operators.smoothing import ewma
from tickloom.operators.spine import time_bounds, build_spine


def interval_vwap(
    ticker: DataFrame, width: timedelta, period_col: str = "period"
) -> DataFrame:
    """Compute each product's VWAP for every interval in which it traded."""
    return product_sums(ticker, width, period_col).select(
        "product_id", period_col, vwap().alias("vwap")
    )


def forward_filled_vwap(
    ticker: DataFrame, products: DataFrame, width: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Build a gap-free VWAP series per listed product by forward-filling empty intervals.

    Each series runs from the product's first trade through the latest trade of any listed product.
    """
    interval_sums = product_sums(ticker, width, "source_period").join(
        products.select("product_id"), "product_id"
    )
    end_time = (
        time_bounds(interval_sums, "source_period")
        .select(col("latest") + width)
        .scalar()
    )
    product_window = Window.partitionBy("product_id").orderBy("source_period")
    observed = interval_sums.withColumns(
        {"vwap": vwap(), "next": lead("source_period").over(product_window)}
    )
    passthrough_cols = ["product_id", "source_period", "vwap", "num_trades"]
    series = build_spine(
        observed,
        col("source_period"),
        coalesce("next", end_time),
        width,
        "period",
        passthrough_cols,
    )
    return series.selectExpr(
        "product_id",
        "period",
        "source_period",
        "vwap",
        "if(period = source_period, num_trades, 0) AS num_trades",
    )


def running_daily_vwap(ticker: DataFrame) -> DataFrame:
    """Compute cumulative trade count, volume and VWAP since midnight per product and trade time."""
    totals = {
        "num_trades": RunningAggregate("sum", lit(1)),
        "running_volume": RunningAggregate("sum", "last_size"),
        "turnover": RunningAggregate("sum", expr("price * last_size")),
    }
    trades = ticker.filter(IS_TRADE).withColumn("day", bucket("time", DAY))
    series = running_totals(trades, ["product_id", "day"], time_axis("time"), totals)
    return series.select(
        "product_id",
        "time",
        "num_trades",
        "running_volume",
        vwap("turnover", "running_volume").alias("running_vwap"),
    )


def smoothed_vwap(
    ticker: DataFrame, alpha: float = 0.2, width: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute interval VWAPs and their EWMA; empty intervals are skipped and cause no decay."""
    return ewma(
        interval_vwap(ticker, width), ["product_id"], "period", width, "vwap", alpha
    )


def sigma_clipped_vwap(ticker: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute hourly VWAP per product after iteratively removing prices beyond ``sigmas``."""
    trades = ticker.filter(IS_TRADE).withColumn("hour", bucket("time", HOUR))
    clipped = sigma_clip(trades, ["product_id", "hour"], "price", "last_size", sigmas)
    return clipped.withColumnRenamed("clipped_mean", "clipped_vwap")


def late_revisions(ticker: DataFrame, width: timedelta = FIVE_MINUTES) -> DataFrame:
    """Return the initial and final VWAP of each interval that received trades after it closed."""
    return (
        ticker.filter(IS_TRADE)
        .withColumn("period", bucket("time", width))
        .withColumn("late", bucket("received_at", width) > col("period"))
        .groupBy("product_id", "period")
        .agg(
            *trade_sums(),
            expr("count_if(late) AS num_late"),
            expr("sum(last_size) FILTER (WHERE NOT late) AS first_volume"),
            expr("sum(last_size * price) FILTER (WHERE NOT late) AS first_turnover"),
            expr("max(received_at) AS settled_at"),
        )
        .filter("num_late > 0")
        .select(
            "product_id",
            "period",
            "num_trades",
            "num_late",
            vwap("first_turnover", "first_volume").alias("first_vwap"),
            vwap().alias("final_vwap"),
            "settled_at",
        )
    )


def slippage_by_side(ticker: DataFrame, width: timedelta = FIVE_MINUTES) -> DataFrame:
    """Compare execution prices with each trade's interval VWAP, per product, day and side.

    All trades in an interval share one benchmark, so it can be weighted using the interval's
    per-side aggregates without joining back to individual trades.
    """
    side = when(col("side").isin(*SIDES), col("side")).alias("side")
    side_sums = roll_up(
        ticker.filter(IS_TRADE), width, ["product_id", side], name="period"
    )
    interval_window = Window.partitionBy("product_id", "period")
    benchmark = F.sum("total_volume_price").over(interval_window) / F.sum(
        "total_volume"
    ).over(interval_window)
    return (
        side_sums.withColumn("benchmark", benchmark)
        .filter("side IS NOT NULL")
        .groupBy("product_id", day_of("period").alias("day"), "side")
        .agg(
            expr("sum(num_trades) AS num_trades"),
            expr("sum(total_volume) AS volume"),
            expr("sum(total_volume_price) / sum(total_volume) AS paid_price"),
            expr(
                "sum(total_volume * benchmark) / sum(total_volume) AS benchmark_price"
            ),
        )
        .withColumn("price_ratio", try_divide("paid_price", "benchmark_price"))
    )
