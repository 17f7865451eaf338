"""Temporary views that expose the models to SQL users and dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.spine import time_bounds
from tickloom.plans.marts import minute_series, minute_sums, vwap_mart
from tickloom.plans.staging import stage_trades
from tickloom.plans.stored import StoredModels


def _register(views: dict[str, DataFrame]) -> list[str]:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def register_stored_views(
    spark: SparkSession, root: str, as_of: datetime | None = None
) -> list[str]:
    """Register the batch or streaming models under ``root`` as views and return the view names.

    Works in any session. Queries on a rollup or the mart read only stored aggregates and see one
    total per minute or interval. The views are snapshots; register them again to refresh.
    """
    models, views = StoredModels(spark, root), {}
    if models.staging.exists():
        views["staging_trades"] = models.staging.read()
    if models.per_minute.exists():
        views["trades_per_minute"] = models.minute_totals()
        views["minutes"] = minute_series(
            time_bounds(models.minute_totals(), "minute", as_of)
        )
    if models.mart.exists():
        views["vwap_5_minute"] = models.vwap_series(as_of)
    return _register(views)


def register_views(raw_df: DataFrame, as_of: datetime | None = None) -> list[str]:
    """Register the raw table and its models as temporary views and return the view names.

    The views are lazy and not materialized: each query reads the raw table, with predicate
    pushdown and column pruning.
    """
    staged_df = stage_trades(raw_df)
    per_minute_df = minute_sums(staged_df)
    views = {
        "ticker": raw_df,
        "staging_trades": staged_df,
        "trades_per_minute": per_minute_df,
        "minutes": minute_series(time_bounds(per_minute_df, "minute", as_of)),
        "vwap_5_minute": vwap_mart(per_minute_df, as_of),
    }
    return _register(views)
