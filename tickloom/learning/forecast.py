"""A one-hour-ahead forecast of each product's trade count.

Hourly activity is autocorrelated and mean-reverting. The model takes the previous hour's count and
adds a fitted fraction of the gap to each of the product's moving averages. Coefficients are shared
across products, so a rarely traded product needs no history of its own.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, greatest, lag, least, lit

from tickloom.functions.clock import HOUR, bucket, floor_time, time_literal
from tickloom.functions.trades import trade_count
from tickloom.operators.spine import time_bounds, fill_gaps, build_spine
from tickloom.storage.scratch import materialize

# Window lengths, in hours, of the moving averages used for mean reversion.
MOVING_AVERAGE_HOURS = (3, 24)
# The ridge penalty, relative to each feature's scale. It shrinks the fit towards "no change",
# which limits the influence of an outlier day in the training data.
RIDGE_PENALTY = 0.5

_MEAN_REVERSION_FEATURES = [f"pull_{hours}" for hours in MOVING_AVERAGE_HOURS]


def _with_features(counts: DataFrame) -> DataFrame:
    """Add lag and mean-reversion features, computed from earlier hours only."""
    window = Window.partitionBy("product_id").orderBy("hour")
    previous = lag("actual", default=0).over(window)
    averages = [
        avg("actual").over(window.rowsBetween(-hours, -1))
        for hours in MOVING_AVERAGE_HOURS
    ]
    features = {
        name: coalesce(mean - previous, lit(0.0))
        for name, mean in zip(_MEAN_REVERSION_FEATURES, averages)
    }
    return counts.withColumns({"previous": previous, **features})


def _fit_ridge(training: DataFrame) -> list[float]:
    """Fit a ridge regression of the hourly change on the mean-reversion features.

    Spark aggregates the normal equations, which are then solved on the driver.
    """
    terms = [*_MEAN_REVERSION_FEATURES, "(actual - previous)"]
    sums = training.selectExpr(
        *(
            f"coalesce(sum({a} * {b}), 0)"
            for a in _MEAN_REVERSION_FEATURES
            for b in terms
        )
    )
    equations = np.reshape(sums.first(), (len(_MEAN_REVERSION_FEATURES), len(terms)))
    gram, target = equations[:, :-1], equations[:, -1]
    weights = np.linalg.lstsq(gram + RIDGE_PENALTY * np.diag(np.diag(gram)), target)[0]
    # Round off floating-point noise caused by nondeterministic summation order across tasks.
    return weights.round(6).tolist()


def forecast_counts(
    ticker: DataFrame,
    products: DataFrame,
    as_of: datetime | None = None,
    test_hours: int = 24,
) -> DataFrame:
    """Return hourly ``actual``, ``previous`` and ``forecast`` trade counts for each product.

    The result covers the last ``test_hours`` complete hours. The model is fitted only on earlier
    hours, and each forecast uses only preceding hours, so the backtest has no look-ahead bias.
    """
    hourly_counts = materialize(
        ticker.groupBy("product_id", bucket("time", HOUR).alias("hour")).agg(
            trade_count().alias("actual")
        )
    )
    earliest, latest = map(
        time_literal, time_bounds(hourly_counts, "hour", as_of).first()
    )
    test_end = floor_time(latest, HOUR)
    test_start = test_end - test_hours * HOUR
    spine = build_spine(
        products, least(earliest, test_start), test_end, HOUR, "hour", ["product_id"]
    )
    history = _with_features(fill_gaps(spine, hourly_counts))

    weights = _fit_ridge(history.filter(col("hour") < test_start))
    change = sum(
        weight * col(feature)
        for weight, feature in zip(weights, _MEAN_REVERSION_FEATURES)
    )
    forecast = greatest(col("previous") + change, lit(0.0)).alias("forecast")
    return history.filter(col("hour") >= test_start).select(
        "product_id", "hour", "actual", "previous", forecast
    )
