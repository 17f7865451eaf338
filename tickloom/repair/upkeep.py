"""Retention and compaction for a continuously loaded raw table."""

from datetime import datetime, timedelta

from tickloom.functions.clock import to_naive_utc
from tickloom.storage.table import RETENTION, Table


def expire_and_compact(
    raw_table: Table,
    ttl: timedelta | None = None,
    as_of: datetime | None = None,
    retention: timedelta = RETENTION,
) -> None:
    """Expire day partitions that ended at least ``ttl`` ago and compact remaining fragmented ones.

    Age is measured from ``as_of``, which defaults to the latest trade time. A partition is retained
    until every downstream view has processed its rows, and expiring it does not affect the views.
    Each step is a single atomic commit, so an interrupted run is safe to retry. Storage is then
    reclaimed with :meth:`Table.release`.
    """
    if ttl is not None and (now := as_of or raw_table.latest_time()):
        raw_table.expire(
            raw_table.days() - raw_table.days(since=to_naive_utc(now - ttl).date())
        )
    if days := raw_table.fragmented_days():
        raw_table.compact(days)
    raw_table.release(retention)
