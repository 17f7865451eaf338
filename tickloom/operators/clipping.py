"""Iterative sigma clipping: repeatedly remove each group's outliers until none remain."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tickloom.operators.joins import join_summary
from tickloom.storage.scratch import materialize

# Compute moments around the previous mean to keep the variance numerically stable.
_MEAN_OFFSET = "sum(copies * (value - centre)) / sum(copies)"
_SUM_OF_SQUARES = (
    f"sum(copies * pow(value - centre, 2)) - sum(copies) * pow({_MEAN_OFFSET}, 2)"
)
_STDDEV = f"sqrt(greatest({_SUM_OF_SQUARES}, 0) / greatest(sum(copies) - 1, 1))"
# Add a tolerance so rounding errors in sums or decimal-to-double conversion cannot create outliers.
_CLIP_THRESHOLD = "reach * (1 + 1e-11) + abs(mean) * 1e-15"
# After a large mean shift (e.g. an extreme outlier was removed), recompute around the new mean.
_IS_PRECISE = f"low = high OR abs(mean - centre) <= 10 * ({_CLIP_THRESHOLD})"


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    sigmas: float = 3.0,
) -> DataFrame:
    """Return ``num_kept``, ``num_removed``, ``rounds`` and the weighted ``clipped_mean`` per group.

    Each iteration removes values more than ``sigmas`` sample standard deviations from the
    unweighted mean of the remaining values. The input is pre-aggregated to one row per group and
    distinct value. Each iteration aggregates these rows for the groups that have not converged,
    so no group has to fit in a single task. Keys must not be null.
    """
    if sigmas < 1:
        raise ValueError("with sigmas below 1 a round could remove a whole group")
    value_counts = materialize(
        df.groupBy(*keys, col(value_col).alias("value")).agg(
            count("*").alias("copies"), F.sum(weight_col).alias("weight")
        )
    )
    active_groups = value_counts.groupBy(*keys).agg(
        expr("count(*) AS num_levels"),
        expr("sum(copies) AS num_rows"),
        expr("0 AS rounds"),
        expr("sum(copies * value) / sum(copies) AS centre"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )
    needs_iteration = (
        "NOT precise OR low < high AND (low < mean - reach OR high > mean + reach)"
    )
    converged_dfs = []
    while not converged_dfs or not active_groups.isEmpty():
        with_bounds = join_summary(
            value_counts, active_groups, keys, counted_by="num_levels"
        )
        inliers = materialize(with_bounds.filter("value BETWEEN low AND high"))
        value_counts = inliers.select(*value_counts.columns)
        clip_stats = _compute_clip_stats(inliers, keys, sigmas)
        converged_dfs.append(
            clip_stats.filter(f"NOT ({needs_iteration})").selectExpr(
                *keys,
                "num_kept",
                "num_rows - num_kept AS num_removed",
                "rounds",
                "clipped_mean",
            )
        )
        active_groups = clip_stats.filter(needs_iteration).selectExpr(
            *keys,
            "num_levels",
            "num_rows",
            "rounds + int(precise) AS rounds",
            "mean AS centre",
            "if(precise, mean - reach, low) AS low",
            "if(precise, mean + reach, high) AS high",
        )
    return reduce(DataFrame.unionByName, converged_dfs)


def _compute_clip_stats(
    value_counts: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    moments = value_counts.groupBy(*keys, "num_rows", "rounds", "centre").agg(
        expr("count(*) AS num_levels"),
        expr("sum(copies) AS num_kept"),
        expr(f"centre + {_MEAN_OFFSET} AS mean"),
        (sigmas * expr(_STDDEV)).alias("reach"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("sum(weight * value) / sum(weight) AS clipped_mean"),
    )
    # Outliers cannot be identified if the moments overflow, so keep all of the group's values.
    has_overflow = "NOT (abs(mean) + reach < double('Infinity'))"
    adjusted_cols = {
        "precise": expr(f"{has_overflow} OR {_IS_PRECISE}"),
        "mean": expr(f"if({has_overflow}, 0, mean)"),
        "reach": expr(f"if({has_overflow}, double('Infinity'), {_CLIP_THRESHOLD})"),
    }
    return materialize(moments.withColumns(adjusted_cols))
