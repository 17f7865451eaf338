"""Market regimes: product-hours grouped by activity, spread and buying pressure."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from tickloom.functions.clock import HOUR, bucket
from tickloom.functions.trades import HAS_PRODUCT_AND_TIME
from tickloom.storage.scratch import materialize

FEATURES = ("log_trades", "log_spread", "buy_share")

_KEYS = ("product_id", "hour")
_SEED = 7
_POINTS_PER_TASK = 200_000
# Differences below this many decimal places come from the order of summation, not from the data.
_DECIMALS = 9


def compute_hourly_features(ticker: DataFrame) -> DataFrame:
    """Per product and hour: the log trade count, log mean relative spread and share of buys."""
    return (
        ticker.filter(
            f"{HAS_PRODUCT_AND_TIME} AND last_size > 0 AND best_bid > 0 AND best_bid < best_ask"
        )
        .groupBy("product_id", bucket("time", HOUR).alias("hour"))
        .agg(
            expr("ln(count(*)) AS log_trades"),
            expr("ln(avg((best_ask - best_bid) / best_ask)) AS log_spread"),
            expr("count_if(side = 'buy') / count(*) AS buy_share"),
        )
    )


def _standardize(name: str, mean: float, deviation: float) -> Column:
    if round(deviation, _DECIMALS) == 0:
        return lit(0.0)
    return F.round((col(name) - mean) / deviation, _DECIMALS)


def cluster_regimes(
    ticker: DataFrame, clusters: int = 4, max_iterations: int = 1000
) -> DataFrame:
    """The :func:`hourly_features` with their k-means ``cluster``, on standardized features.

    The seeding of k-means depends on how rows are laid out, so they are partitioned and sorted by
    key first: the same input then gives the same clusters on any cluster of machines. It is an
    error if they have not settled after ``max_iterations``.
    """
    features = materialize(compute_hourly_features(ticker))
    count, *moments = features.selectExpr(
        "count(*)", *(f"array(avg({name}), stddev_pop({name}))" for name in FEATURES)
    ).first()
    if count == 0:
        return features.withColumn("cluster", lit(0))

    point = array(*(_standardize(name, *pair) for name, pair in zip(FEATURES, moments)))
    points = features.withColumn("features", array_to_vector(point))
    tasks = count // _POINTS_PER_TASK + 1
    laid_out = points.repartition(tasks, *_KEYS).sortWithinPartitions(*_KEYS)
    k_means = KMeans(
        k=clusters, seed=_SEED, maxIter=max_iterations, predictionCol="cluster"
    )
    model = k_means.fit(laid_out)
    if model.summary.numIter >= max_iterations:
        raise RuntimeError(f"k-means did not settle within {max_iterations} rounds")
    return model.transform(points).drop("features")
