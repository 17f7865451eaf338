"""Strict ingestion: accept a connection's ticks only between its acknowledgement and first error."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.ingest.decode import (
    ACKNOWLEDGEMENT_TYPE,
    IS_REJECTED,
    IS_TICK,
    decode_ticks,
)
from tickloom.operators.joins import join_summary
from tickloom.storage.scratch import materialize
from tickloom.storage.table import Load, Table


def ingest_until_error(
    messages: DataFrame, raw_table: Table, batch_id: Load
) -> DataFrame:
    """Append each connection's ticks up to its first error and return a summary per connection.

    The write is idempotent per ``batch_id``. A connection is ``refused`` if its first message is
    not the acknowledgement, ``failed`` at its first rejected message, and otherwise ``completed``.
    The cutoff is a minimum over message IDs, so no connection has to be sorted or read by a single
    task.
    """
    decoded = materialize(decode_ticks(messages).drop("payload"))
    cutoffs = (
        decoded.groupBy("connection_id")
        .agg(
            expr(
                f"min_by(message_type <=> '{ACKNOWLEDGEMENT_TYPE}', message_id) AS accepted"
            ),
            expr("min(message_id) AS opening"),
            expr(f"min(message_id) FILTER (WHERE {IS_REJECTED}) AS fault"),
        )
        .selectExpr(
            "connection_id",
            "if(accepted, if(fault IS NULL, 'completed', 'failed'), 'refused') AS outcome",
            "if(accepted, fault, opening) AS stop_message_id",
        )
    )
    with_cutoffs = join_summary(decoded, cutoffs, ["connection_id"])
    should_store = (
        f"{IS_TICK} AND (stop_message_id IS NULL OR message_id < stop_message_id)"
    )
    raw_table.append(with_cutoffs.filter(should_store), batch_id)
    return with_cutoffs.groupBy(*cutoffs.columns).agg(
        expr(f"count_if({should_store}) AS rows_stored"),
        expr("count_if(message_id > stop_message_id) AS messages_unread"),
    )
