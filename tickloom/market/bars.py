"""OHLCV candles and close-to-close realized volatility."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, log, struct, when

from tickloom.functions.clock import FIVE_MINUTES, MINUTE, bucket, day_of
from tickloom.functions.trades import IS_TRADE, SIDES, TRADE_ORDER


def _opening_price() -> Column:
    return F.min(struct(*TRADE_ORDER))["price"]


def _closing_price() -> Column:
    return F.max(struct(*TRADE_ORDER))["price"]


def candles(ticker: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Compute OHLCV, volume by side and VWAP per product for each interval that has trades."""
    return (
        ticker.filter(IS_TRADE)
        .groupBy("product_id", bucket("time", width).alias("minute"))
        .agg(
            _opening_price().alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            _closing_price().alias("close_price"),
            F.sum("last_size").alias("volume"),
            *(
                expr(f"sum(if(side = '{s}', last_size, 0)) AS {s}_volume")
                for s in SIDES
            ),
            expr("sum(price * last_size) / sum(last_size) AS vwap"),
            count("*").alias("num_trades"),
        )
    )


def realized_volatility(
    ticker: DataFrame, width: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute ``sqrt(sum(log_return ** 2))`` over consecutive candle closes per product and day."""
    closes = candles(ticker, width).select("product_id", "minute", "close_price")
    window = Window.partitionBy("product_id").orderBy("minute")
    is_consecutive = lag("minute").over(window) + width == col("minute")
    log_return = log(col("close_price") / lag("close_price").over(window))
    return (
        closes.withColumn("move", when(is_consecutive, log_return))
        .filter("move IS NOT NULL")
        .groupBy("product_id", day_of("minute").alias("day"))
        .agg(
            expr("count(*) AS num_returns"),
            expr("sqrt(sum(move * move)) AS volatility"),
            expr("max(abs(move)) AS max_move"),
        )
    )
