"""Full refresh and data tests for the model tables."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickloom.functions.clock import MINUTE, floor_time
from tickloom.functions.trades import SIDES
from tickloom.plans.staging import COLUMN_RENAMES
from tickloom.plans.stored import StoredModels
from tickloom.quality import checks
from tickloom.quality.reconcile import reconcile
from tickloom.storage.scratch import materialize
from tickloom.storage.table import Table


@dataclass(frozen=True)
class Models:
    """The models as read from storage, plus the raw table if it should also be tested."""

    raw: DataFrame | None
    staging: DataFrame
    per_minute: DataFrame
    mart: DataFrame

    def disagreements(self) -> DataFrame:
        """Return the mart intervals that differ from totals recomputed from the staged trades."""
        return reconcile(self.mart, self.staging)


def build_models(
    raw: Table | DataFrame, root: str, as_of: datetime | None = None
) -> Models:
    """Rebuild the ``staging``, ``per_minute`` and ``mart`` tables under ``root``, in that order."""
    stored_models = StoredModels(
        raw.spark if isinstance(raw, Table) else raw.sparkSession, root
    )
    raw_df = stored_models.rebuild(raw)
    mart_df = materialize(stored_models.vwap_series(as_of))
    return Models(
        raw_df, stored_models.staging.read(), stored_models.minute_totals(), mart_df
    )


def open_models(spark: SparkSession, root: str) -> Models:
    """Load the batch-built or live models under ``root`` without modifying them.

    The mart is read over the full staging time range so that a stale mart can be detected.
    """
    stored_models = StoredModels(spark, root)
    staging_df = stored_models.staging.read()
    bounds_df = staging_df.agg(
        floor_time(F.min("trade_time"), MINUTE).alias("earliest"),
        floor_time(F.max("trade_time"), MINUTE).alias("latest"),
    )
    mart_df = materialize(stored_models.vwap_series(bounds=bounds_df))
    return Models(None, staging_df, stored_models.minute_totals(), mart_df)


def _trade_tests(
    trades_df: DataFrame, column_renames: dict[str, str]
) -> list[DataFrame]:
    required_cols = [column_renames.get(name, name) for name in checks.REQUIRED_COLUMNS]
    unique_cols = [column_renames.get(name, name) for name in checks.UNIQUE_COLUMNS]
    duplicate_counts_df = checks.failures_by_column(
        checks.duplicate_values(trades_df, unique_cols), unique_cols
    )
    return [
        checks.column_failures(trades_df, required_cols, {"side": SIDES}),
        duplicate_counts_df.withColumn("test", lit("unique")),
    ]


def run_data_tests(models: Models) -> DataFrame:
    """Return one row per data test with its failure count; all tests run even if some fail."""
    reconcile_exprs = (
        "'reconcile' AS test",
        "'minute' AS column_name",
        "count(*) AS failures",
    )
    tests_by_model = {
        "raw": [] if models.raw is None else _trade_tests(models.raw, {}),
        "staging": _trade_tests(models.staging, COLUMN_RENAMES),
        "per_minute": [
            checks.column_failures(models.per_minute, models.per_minute.columns)
        ],
        "mart": [
            checks.column_failures(models.mart, models.mart.columns),
            models.disagreements().selectExpr(*reconcile_exprs),
        ],
    }
    results = [
        failures_df.select(lit(model).alias("model"), "test", "column_name", "failures")
        for model, model_tests in tests_by_model.items()
        for failures_df in model_tests
    ]
    return reduce(DataFrame.unionByName, results).selectExpr(
        "*", "failures = 0 AS passed"
    )
