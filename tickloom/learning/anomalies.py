"""Anomaly detection on the per-minute ingestion rate."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tickloom.functions.clock import DAY
from tickloom.monitoring.rate import rate_series
from tickloom.operators.spine import time_bounds


def _training_median(value_sql: str) -> Column:
    """Return the lower median of the training rows for each hour of day (60 rows per day)."""
    return expr(
        f"percentile_disc(0.5) WITHIN GROUP (ORDER BY if(scored, NULL, {value_sql}))"
        " OVER (PARTITION BY hour(minute))"
    ).cast("bigint")


def detect_rate_anomalies(
    counts: DataFrame, scoring_period: timedelta = DAY, threshold: int = 5
) -> DataFrame:
    """Score each minute of the last ``scoring_period`` against its historical hour-of-day baseline.

    A minute is an anomaly if its count is more than ``threshold`` median absolute deviations (MAD)
    from the median, with the MAD floored at 1. Medians make the baseline robust to past outages and
    spikes. ``is_anomaly`` is null for an hour of day with no history.
    """
    scoring_start = (
        time_bounds(counts, "minute").select(col("latest") - scoring_period).scalar()
    )
    abs_deviation = "abs(num_trades - expected)"
    return (
        rate_series(counts)
        .withColumn("scored", col("minute") >= scoring_start)
        .withColumn("expected", _training_median("num_trades"))
        .withColumn("deviation", _training_median(abs_deviation))
        .filter("scored")
        .selectExpr(
            "minute",
            "num_trades AS num_rows",
            "expected",
            "deviation",
            f"{abs_deviation} > {threshold} * greatest(deviation, 1) AS is_anomaly",
        )
    )
