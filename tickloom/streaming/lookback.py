"""Look up existing rows that may match a batch, without a full table scan."""

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from tickloom.functions.clock import DAY, HOUR, floor_time, time_literal
from tickloom.storage.table import Table

# Maximum number of time ranges in the scan filter; neighbouring ranges are merged to fit.
_MAX_RANGES = 32
# Maximum batch size, in rows, for broadcasting the batch's 8-byte key hashes.
_BROADCAST_ROWS = 2_000_000


def read_nearby_rows(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta = timedelta(0),
) -> DataFrame:
    """Return a superset of the stored rows that match ``batch`` on ``keys`` within ``tolerance``.

    The batch's timestamps prune daily partitions and Parquet row groups, so the cost scales with
    the batch rather than the table. Timestamp and key matching is null-safe.
    """
    time_col = col(table.time_column)
    hourly_stats = (
        batch.groupBy(floor_time(time_col, HOUR))
        .agg(
            F.min(time_col).alias("low"),
            F.max(time_col).alias("high"),
            count("*").alias("rows"),
        )
        .collect()
    )
    ranges = sorted(
        (row.low - tolerance, row.high + tolerance) for row in hourly_stats if row.low
    )
    days = {
        low.date() + offset * DAY
        for low, high in ranges
        for offset in range((high.date() - low.date()).days + 1)
    }
    group_size = max(1, math.ceil(len(ranges) / _MAX_RANGES))
    groups = [
        ranges[start : start + group_size]
        for start in range(0, len(ranges), group_size)
    ]
    predicates = [
        time_col.between(time_literal(group[0][0]), time_literal(group[-1][1]))
        for group in groups
    ]
    if len(ranges) < len(hourly_stats):
        days.add(None)
        predicates.append(time_col.isNull())

    existing_df = table.read(days).filter(reduce(or_, predicates, lit(False)))
    if sum(row.rows for row in hourly_stats) > _BROADCAST_ROWS:
        return existing_df
    key_hashes_df = broadcast(batch.select(xxhash64(*keys).alias("_key")))
    return existing_df.join(key_hashes_df, xxhash64(*keys) == col("_key"), "left_semi")
