"""Compress mostly consecutive ids into ranges, using bitmaps to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_WORD_BITS = 64


def _bitmap_to_ids(bitmap_sql: str) -> str:
    offsets_sql = f"filter(sequence(0, {_WORD_BITS - 1}), place -> getbit({bitmap_sql}, place) = 1)"
    return f"transform({offsets_sql}, place -> base + place)"


def id_runs(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return each key's non-null ids as disjoint ranges from ``first_id`` to ``last_id``.

    Tasks set one bit per id in 64-bit words, which deduplicates the ids and cuts the shuffled rows
    of a gap-free series by a factor of 64. A range ends at a missing id or at a word boundary, so
    ranges may be adjacent.
    """
    bitmaps_df = df.groupBy(expr(f"{id_col} & -{_WORD_BITS} AS base"), *keys).agg(
        expr(f"bit_or(shiftleft(1L, int({id_col} & {_WORD_BITS - 1}))) AS seen")
    )
    boundaries_df = bitmaps_df.selectExpr(
        *keys,
        f"{_bitmap_to_ids('seen & ~shiftleft(seen, 1)')} AS first_id",
        f"{_bitmap_to_ids('seen & ~shiftrightunsigned(seen, 1)')} AS last_id",
    )
    return boundaries_df.selectExpr(*keys, "inline(arrays_zip(first_id, last_id))")
