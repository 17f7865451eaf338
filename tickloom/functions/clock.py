"""Arithmetic on UTC ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, when, window

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)


def _to_column(time: Column | str) -> Column:
    return col(time) if isinstance(time, str) else time


def to_naive_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def time_literal(moment: datetime | None) -> Column:
    """Return ``moment`` as a UTC literal; ``F.lit`` would treat a naive datetime as local time."""
    return lit(None if moment is None else to_naive_utc(moment).isoformat()).cast(
        "timestamp_ntz"
    )


def interval_sql(length: timedelta) -> str:
    """Format ``length`` as a SQL interval literal."""
    return f"INTERVAL {length // MICROSECOND} MICROSECONDS"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return call_function("div", _to_column(end) - _to_column(start), lit(MICROSECOND))


def bucket(time: Column | str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned window that contains ``time``.

    Uses Spark's tumbling window, which compiles to integer arithmetic and is preferred for raw
    rows. Spark allows only one per projection and drops rows with a null timestamp;
    :func:`floor_time` has neither restriction but is several times more expensive.
    """
    return window(time, f"{width // MICROSECOND} microseconds")["start"]


def bucket_or_null(time: str, width: timedelta) -> Column:
    """Apply :func:`bucket`, keeping rows with a null timestamp. Still limited to one per projection."""
    return when(
        col(time).isNotNull(), bucket(coalesce(time, time_literal(EPOCH)), width)
    )


def floor_time(time: Column | str, width: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``width``, preserving nulls."""
    remainder = pmod(
        micros_between(time_literal(EPOCH), time), lit(width // MICROSECOND)
    )
    return _to_column(time) - remainder * lit(MICROSECOND)


def ceil_time(time: Column | str, width: timedelta) -> Column:
    """Round ``time`` up to a multiple of ``width``, preserving nulls."""
    return floor_time(_to_column(time) + (width - MICROSECOND), width)


def day_of(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return _to_column(time).cast("date")
