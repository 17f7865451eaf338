"""Order book reconstruction from level2 channel snapshots and updates.

A price level depends only on its latest change and the book's latest snapshot, so messages do not
need to be replayed in order and a high-volume book can be distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, get, when

from tickloom.functions import wire
from tickloom.functions.trades import SIDES
from tickloom.ingest.decode import filter_product_messages
from tickloom.operators.joins import join_summary
from tickloom.operators.ordering import greatest_rows
from tickloom.schemas import DOUBLE, LONG, TEXT, schema_of
from tickloom.storage.scratch import materialize

_BOOK_KEY = ["connection_id", "product_id"]
_LEVEL_KEY = [*_BOOK_KEY, "side", "price"]

CHANGE_SCHEMA = schema_of(
    connection_id=LONG,
    product_id=TEXT,
    side=TEXT,
    price=DOUBLE,
    size=DOUBLE,
    message_id=LONG,
    place=LONG,
)

# Sentinel side for the first row of a snapshot, which invalidates the book's earlier changes.
_RESET = "reset"


def book_changes(messages: DataFrame) -> DataFrame:
    """Return one row per valid snapshot or update entry. ``place`` is its index in the message."""

    def parse_entries(field: str) -> str:
        # Parse each entry separately so that a malformed one does not invalidate the others.
        raw_entries = f"coalesce(from_json(body.{field}, 'array<string>'), array())"
        return f"transform({raw_entries}, entry -> from_json(entry, 'array<string>'))"

    snapshot_sql = f"""concat(
        array(array('{_RESET}', '0', '0')),
        transform({parse_entries("bids")}, level -> array_prepend(level, 'buy')),
        transform({parse_entries("asks")}, level -> array_prepend(level, 'sell'))
    )"""
    update_sql = (
        f"filter({parse_entries('changes')}, change -> get(change, 0) IN {SIDES})"
    )
    field_types = dict.fromkeys(("bids", "asks", "changes"), "string")
    return (
        filter_product_messages(messages, ["snapshot", "l2update"], **field_types)
        .selectExpr(
            *_BOOK_KEY,
            "message_id",
            f"posexplode(if(message_type = 'snapshot', {snapshot_sql}, {update_sql})) AS (place, entry)",
        )
        .withColumns(
            {
                "side": get("entry", 0),
                # Adding 0.0 normalizes -0.0 to 0.0.
                "price": expr(wire.as_number("get(entry, 1)")) + 0.0,
                "size": expr(wire.as_number("get(entry, 2)")),
            }
        )
        .filter("price >= 0 AND size >= 0")
        .select(*CHANGE_SCHEMA.names)
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per price level and the latest snapshot marker per book."""
    return greatest_rows(changes, _LEVEL_KEY, ["message_id", "place"])


def changes_in_force(changes: DataFrame) -> DataFrame:
    """Return the :func:`latest_changes` not superseded by a later snapshot, including deletes."""
    snapshots = changes.filter(col("side") == _RESET)
    latest_resets = snapshots.groupBy(*_BOOK_KEY).agg(
        F.max("message_id").alias("reset_id")
    )
    with_reset_id = join_summary(changes, latest_resets, _BOOK_KEY, "left")
    return latest_changes(
        with_reset_id.filter("reset_id IS NULL OR message_id >= reset_id").drop(
            "reset_id"
        )
    )


def open_levels(changes: DataFrame) -> DataFrame:
    """Return the price levels open after ``changes``, with the message that last updated each."""
    return changes_in_force(changes).filter("size > 0").drop("place")


def book_depth(messages: DataFrame, band: float = 0.001) -> DataFrame:
    """Return each book's final best prices, level counts and depth within ``band`` of those prices.

    A book whose best bid is above its best ask is ``crossed``, which means that updates were lost
    and a new snapshot is needed.
    """
    levels = materialize(open_levels(materialize(book_changes(messages))))
    is_bid = col("side") == "buy"
    is_ask = col("side") == "sell"
    price, size = col("price"), col("size")
    top_of_book = levels.groupBy(*_BOOK_KEY).agg(
        F.max(when(is_bid, price)).alias("best_bid"),
        F.min(when(is_ask, price)).alias("best_ask"),
    )
    in_bid_band = is_bid & (price >= col("best_bid") * (1 - band))
    in_ask_band = is_ask & (price <= col("best_ask") * (1 + band))
    return (
        join_summary(levels, top_of_book, _BOOK_KEY)
        .groupBy(*top_of_book.columns)
        .agg(
            count_if(is_bid).alias("bid_levels"),
            count_if(is_ask).alias("ask_levels"),
            F.sum(when(in_bid_band, size).otherwise(0)).alias("bid_depth"),
            F.sum(when(in_ask_band, size).otherwise(0)).alias("ask_depth"),
        )
        .selectExpr("*", "(best_bid > best_ask) IS TRUE AS crossed")
    )
