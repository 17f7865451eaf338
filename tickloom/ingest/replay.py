"""Replay archived messages into the raw table without duplicating existing trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json

from tickloom.functions import wire
from tickloom.functions.trades import HAS_TRADE_KEY
from tickloom.ingest.decode import IS_REJECTED, IS_TICK
from tickloom.ingest.tables import decode_for_storage
from tickloom.operators.joins import find_unmatched_candidates
from tickloom.operators.ordering import greatest_rows
from tickloom.schemas import (
    FEED_MESSAGES_SCHEMA,
    TEXT,
    TICKER_SCHEMA,
    TRADE_KEY,
    schema_of,
)
from tickloom.sources.files import JSON_OPTIONS
from tickloom.storage.scratch import materialize
from tickloom.storage.table import Table


def write_archive(messages: DataFrame, archive_dir: str) -> None:
    """Append messages to a JSON Lines archive, one per line, with their ids and arrival time."""
    messages.select(*FEED_MESSAGES_SCHEMA.names).write.options(**JSON_OPTIONS).mode(
        "append"
    ).json(archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recursively read messages written to ``archive_dir`` by :func:`write_archive` or the file sink.

    A line with a missing or corrupt envelope is treated as a raw payload. Its ids are null and
    ``received_at`` is the file's modification time.
    """
    lines = spark.read.text(archive_dir, recursiveFileLookup=True)
    envelope_schema = schema_of(FEED_MESSAGES_SCHEMA, type=TEXT, damaged=TEXT)
    options = {**JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"}
    parsed = lines.select(
        "value",
        expr(wire.to_utc_ntz("_metadata.file_modification_time")).alias("written_at"),
        from_json("value", envelope_schema, options).alias("line"),
    )
    is_envelope = (
        "line.message_id IS NOT NULL AND line.type IS NULL AND line.damaged IS NULL"
    )
    fallbacks = {"received_at": "written_at", "payload": "value"}
    return parsed.selectExpr(
        *(
            f"if({is_envelope}, line.{n}, {fallbacks.get(n, 'NULL')}) AS {n}"
            for n in FEED_MESSAGES_SCHEMA.names
        )
    )


def replay_messages(messages: DataFrame, raw: Table, quarantine: Table) -> DataFrame:
    """Append and return the trades missing from ``raw``, keeping the first message per trade.

    Ticks without a product or trade id cannot be matched to stored trades and are skipped.
    Malformed messages go to ``quarantine``. Replaying is idempotent for both tables.
    """
    decoded = materialize(decode_for_storage(messages))
    rejected = decoded.filter(IS_REJECTED).select(*quarantine.schema.names)
    quarantine.append(rejected.exceptAll(quarantine.read()))

    candidates = decoded.filter(f"{IS_TICK} AND {HAS_TRADE_KEY}").selectExpr(
        *TICKER_SCHEMA.names, "message_id", "~message_id AS earliness"
    )
    raw.refuse_expired(candidates)
    deduplicated = greatest_rows(candidates, TRADE_KEY, ["earliness"])
    return raw.append(find_unmatched_candidates(raw.read(), deduplicated, TRADE_KEY))
