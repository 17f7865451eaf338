"""Tiled computation of a correlation matrix for many series with missing values."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tickloom.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_PER_TILE = 64
_MIN_POINTS = 3
# A series with a smaller value range is treated as constant, to allow for rounding error.
_MIN_SPAN = 1e-12


def correlation_matrix(
    points: DataFrame,
    series_col: str,
    position_col: str,
    value_col: str,
    series_per_tile: int = SERIES_PER_TILE,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of series over their common positions.

    ``points`` has one row per ``series_col`` (a string column) and ``position_col``. The result
    has ``series_a`` < ``series_b``, ``num_points`` and ``correlation``, which is null if there are
    fewer than three common points or either series is constant over them. Pairs with no common
    position are omitted.

    A self-join would produce a row for every pair at every position. Instead, series are hashed
    into bands of about ``series_per_tile``, and a task computes the tile for two bands from dense
    arrays. Pairs are only materialized as rows in the final result.
    """
    points = materialize(
        points.selectExpr(
            f"{series_col} AS series",
            f"{position_col} AS position",
            f"{value_col} AS value",
        )
    )
    num_bands = max(
        1, math.ceil(points.select("series").distinct().count() / series_per_tile)
    )
    tiled_df = points.selectExpr(
        "*",
        f"pmod(xxhash64(series), {num_bands}) AS band",
        f"explode(sequence(0, {num_bands - 1})) other",
    ).selectExpr(
        "*", "least(band, other) AS tile_row", "greatest(band, other) AS tile_column"
    )
    return tiled_df.groupBy("tile_row", "tile_column").applyInArrow(
        _correlate_tile,
        "series_a string, series_b string, num_points bigint, correlation double",
    )


def _centre(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred rows, with NaN replaced by 0, and a mask of non-constant rows."""
    varies = np.nanmax(values, axis=1) - np.nanmin(values, axis=1) >= _MIN_SPAN
    return np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True)), varies


def _correlate_tile(points: pa.Table) -> pa.Table:
    names, first_idx, row_idx = np.unique(
        points["series"].to_numpy(), return_index=True, return_inverse=True
    )
    positions, col_idx = np.unique(points["position"].to_numpy(), return_inverse=True)
    matrix = np.full((len(names), len(positions)), np.nan)
    matrix[row_idx, col_idx] = points["value"].to_numpy()
    has_value = ~np.isnan(matrix)
    band, other_band = (
        points[name].to_numpy()[first_idx] for name in ("band", "other")
    )

    results = []
    for i in range(len(names)):
        overlap = has_value & has_value[i]
        pair_mask = (
            (np.arange(len(names)) > i) & (band == other_band[i]) & overlap.any(axis=1)
        )
        overlap = overlap[pair_mask]
        x, x_varies = _centre(np.where(overlap, matrix[i], np.nan))
        y, y_varies = _centre(np.where(overlap, matrix[pair_mask], np.nan))
        num_points = overlap.sum(axis=1)
        is_defined = (num_points >= _MIN_POINTS) & x_varies & y_varies
        denominator = np.where(
            is_defined, np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)), 1
        )
        coefficient = np.clip((x * y).sum(axis=1) / denominator, -1, 1)
        results.append(
            pa.table(
                {
                    "series_a": pa.array([names[i]] * len(num_points), pa.string()),
                    "series_b": pa.array(names[pair_mask], pa.string()),
                    "num_points": num_points,
                    "correlation": pa.array(coefficient, mask=~is_defined),
                }
            )
        )
    return pa.concat_tables(results).combine_chunks()
