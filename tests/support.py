"""Shared test helpers for building rows, running reference SQL and comparing results."""

import math
import os
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.catalog import QUERIES
from tickloom.plain_sql import plain_sql
from tickloom.schemas import TICKER_SCHEMA
from tickloom.session import build_session
from tickloom.sources.capture import SCHEMAS, table_path
from tickloom.storage.filesystem import FileSystem


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session in a time zone far from UTC to expose time zone dependencies."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # Fail the test if a join is planned as an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
    }
    spark = build_session("local[*]", config)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def parse_utc(timestamp: str) -> datetime:
    """Parse a UTC timestamp, defaulting the date to 2024-03-01."""
    return datetime.fromisoformat(
        timestamp if "-" in timestamp else f"2024-03-01 {timestamp}"
    )


def make_tick(
    event_time: str | None,
    price: float | None = 10.0,
    size: float | None = 1.0,
    **fields,
) -> dict:
    """Build a raw tick row. ``received_at`` is the event time unless overridden in ``fields``."""
    return {
        "sequence": 1,
        "trade_id": 1,
        "price": price,
        "last_size": size,
        "time": event_time and parse_utc(event_time),
        "product_id": "AAA-ZUD",
        "side": "buy",
        "received_at": parse_utc(event_time or "00:00"),
        **fields,
    }


def make_messages(*payloads: str | None, first_id: int = 1, **fields) -> list[dict]:
    """Build feed messages for one connection, with sequential IDs in payload order."""
    envelope = {
        "listener_id": 1,
        "connection_id": 1,
        "received_at": parse_utc("09:00"),
        **fields,
    }
    return [
        {"message_id": message_id, "payload": payload, **envelope}
        for message_id, payload in enumerate(payloads, first_id)
    ]


def make_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from ``rows``, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType = TICKER_SCHEMA
) -> DataFrame:
    """Build a DataFrame from ``rows``, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_capture(capture_dir: Path, **tables: Sequence[dict]) -> str:
    """Write a capture as Parquet and return its path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(capture_dir, name),
        )
    return str(capture_dir)


def add_stream_file(
    source_dir: Path, rows: Sequence[dict], schema: StructType = TICKER_SCHEMA
) -> None:
    """Write ``rows`` to a new Parquet file, setting its mtime so a file stream reads it last."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    file = source_dir / f"part-{file_index}.parquet"
    pq.write_table(make_arrow_table(rows, schema), file)
    os.utime(file, (time.time() + file_index,) * 2)


class SimulatedCrash(Exception):
    """A failure injected by a test."""


def run_with_crashes(job: Callable[[], object]) -> int:
    """Retry ``job`` until it succeeds, failing each commit once, and return the crash count."""
    original_publish = FileSystem.publish
    failed_commits = set()

    def flaky_publish(fs: FileSystem, staging_path: str, target: str) -> None:
        is_commit = target.split("/")[-2] not in ("inserts", "rewrites", "changes")
        if is_commit and target not in failed_commits:
            failed_commits.add(target)
            raise SimulatedCrash(target)
        original_publish(fs, staging_path, target)

    with patch.object(FileSystem, "publish", flaky_publish):
        while True:
            prior_crash_count = len(failed_commits)
            try:
                job()
                return prior_crash_count
            except (SimulatedCrash, StreamingQueryException):
                if len(failed_commits) == prior_crash_count:
                    raise


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing the last batch."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for file in (checkpoint_dir / "commits").glob(f"*{last_batch_id}*"):
        file.unlink()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a config value on the shared session."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def run_sql(capture_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``capture_dir`` and any ``extra_tables``."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(table_path(capture_dir, table_name))
            if path.exists():
                file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
                conn.read_parquet(file_glob).create_view(table_name)
        for name, arrow_table in extra_tables.items():
            conn.register(name, arrow_table)
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float columns first so rounding cannot reorder keyed rows."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values + [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(actual: object, expected: object, rel_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel_tol, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, rel_tol: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        rows_match = all(
            _values_match(*pair, rel_tol) for pair in zip(actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, capture_dir: str, query_name: str) -> None:
    """Assert that ``df`` matches the result of the query's reference SQL on ``capture_dir``."""
    assert_same_rows(df.toArrow(), run_sql(capture_dir, plain_sql(QUERIES[query_name])))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted ascending with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
