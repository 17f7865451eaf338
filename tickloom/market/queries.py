"""Market analytics queries over the capture in ``sf_dir``.

A trade is defined as a tick with a product, a timestamp, and a positive price and size.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.market import (
    activity,
    bars,
    books,
    currencies,
    distributions,
    quotes,
    vwap,
)
from tickloom.market.volume_bars import build_volume_bars
from tickloom.sources.capture import read_messages, read_table


def vwap_carried_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 5-minute VWAP series per product, forward-filled across empty intervals.

    Intended for valuations and charts, where filling with 0 would be wrong. ``source_period``
    shows how stale each value is.
    """
    return vwap.forward_filled_vwap(
        read_table(spark, sf_dir, "ticker"), read_table(spark, sf_dir, "products")
    )


def vwap_running_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's cumulative VWAP since midnight at every trade timestamp.

    This is the standard benchmark for an order executed over the course of the day.
    """
    return vwap.running_daily_vwap(read_table(spark, sf_dir, "ticker"))


def vwap_ewma(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's 5-minute VWAP and its exponentially weighted moving average.

    Each non-empty interval has a weight of 0.2, and the product's full prior history has 0.8.
    """
    return vwap.smoothed_vwap(read_table(spark, sf_dir, "ticker"))


def vwap_outlier_clipped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly VWAP per product after removing price outliers by iterative sigma clipping.

    A large spike masks smaller ones by inflating the standard deviation, so one pass is not enough.
    """
    return vwap.sigma_clipped_vwap(read_table(spark, sf_dir, "ticker"))


def late_vwap_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how late-arriving trades revised each 5-minute VWAP after its interval closed.

    This shows the error in a VWAP read immediately at the end of its interval.
    """
    return vwap.late_revisions(read_table(spark, sf_dir, "ticker"))


def vwap_slippage_by_side(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return slippage against the 5-minute VWAP per product, day and side.

    A ratio above 1 is unfavorable for buyers, and a ratio below 1 is unfavorable for sellers.
    """
    return vwap.slippage_by_side(read_table(spark, sf_dir, "ticker"))


def ohlcv_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one-minute OHLCV candles per product, with VWAP and volume by side."""
    return bars.candles(read_table(spark, sf_dir, "ticker"))


def volume_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each product's daily trades into 50 bars of approximately equal volume.

    Unlike time bars, volume bars are shorter when trading is heavy and longer when it is light.
    """
    return build_volume_bars(read_table(spark, sf_dir, "ticker"))


def realized_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily realized volatility per product, based on 5-minute closing prices."""
    return bars.realized_volatility(read_table(spark, sf_dir, "ticker"))


def time_weighted_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time-weighted mid price and spread per product and hour.

    Weighting by duration prevents a burst of short-lived quotes from dominating the average.
    """
    return quotes.time_weighted_mid_and_spread(read_table(spark, sf_dir, "ticker"))


def trade_markouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one- and five-minute mid-price markouts for buys and sells.

    A mid price that keeps moving in the direction of the trade suggests informed trading.
    """
    return quotes.markouts(read_table(spark, sf_dir, "ticker"))


def effective_spreads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare effective and quoted spreads per product and day."""
    return quotes.effective_spreads(read_table(spark, sf_dir, "ticker"))


def order_book_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best prices and nearby depth of each order book, flagging crossed books."""
    return books.book_depth(read_messages(spark, sf_dir))


def largest_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 trades by turnover per product and day."""
    return activity.largest_trades(read_table(spark, sf_dir, "ticker"))


def market_movers_24h(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each product's activity and VWAP in the last 24 hours with the prior 24 hours."""
    return activity.market_movers(
        read_table(spark, sf_dir, "ticker"), read_table(spark, sf_dir, "products")
    )


def price_move_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the events of a price alert that fires on each 1 percent move and then resets.

    Replaying the alert shows how often subscribers would have been notified.
    """
    return activity.price_moves(read_table(spark, sf_dir, "ticker"))


def return_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation of hourly VWAP returns between products."""
    return activity.return_correlation(read_table(spark, sf_dir, "ticker"))


def turnover_home_currency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily turnover per product in the home currency, using the rate as of each trade.

    Turnover in different quote currencies cannot be compared or summed without conversion.
    """
    return currencies.home_currency_turnover(
        read_table(spark, sf_dir, "ticker"), read_table(spark, sf_dir, "products")
    )


def cross_rate_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each cross pair's hourly VWAP with the rate implied by its home-currency legs.

    A ratio far from 1 indicates either bad data or an arbitrage opportunity.
    """
    return currencies.cross_rates(
        read_table(spark, sf_dir, "ticker"), read_table(spark, sf_dir, "products")
    )


def currency_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Value each currency in the home currency via the shortest path of traded products."""
    return currencies.home_currency_values(
        read_table(spark, sf_dir, "ticker"), read_table(spark, sf_dir, "products")
    )


def approx_trade_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile trade size per product and day."""
    return distributions.size_quantiles(read_table(spark, sf_dir, "ticker"))


def approx_busy_price_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the price levels that each account for at least 0.5 percent of a product's trades.

    The counts are exact.
    """
    return distributions.frequent_price_levels(read_table(spark, sf_dir, "ticker"))


def approx_weighted_median_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the volume-weighted median price per product and hour.

    This benchmark is more robust to bad ticks than VWAP. The median is exact.
    """
    return distributions.weighted_median_price(read_table(spark, sf_dir, "ticker"))
