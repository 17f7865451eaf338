"""Queries that fit and apply the models on the captured dataset in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.learning import anomalies, forecast, impact, regimes, sides
from tickloom.sources.capture import read_table


def trade_count_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one-hour-ahead forecasts and actual trade counts per product for the last day.

    Used for capacity planning and alert thresholds. The last day is held out from training.
    """
    return forecast.forecast_counts(
        read_table(spark, sf_dir, "ticker"), read_table(spark, sf_dir, "products")
    )


def trade_side_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the side of each trade in the last day, using a model trained on earlier days.

    Used to impute missing or malformed sides.
    """
    return sides.predict_recent_sides(read_table(spark, sf_dir, "ticker"))


def market_regime_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each product-hour to one of four market regimes.

    The regimes are k-means clusters of activity, spread and share of buys.
    """
    return regimes.cluster_regimes(read_table(spark, sf_dir, "ticker"))


def price_impact_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the impact of net buying on each product's mid price over five-minute intervals."""
    return impact.fit_price_impact(read_table(spark, sf_dir, "ticker"))
