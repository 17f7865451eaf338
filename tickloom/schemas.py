"""Explicit schemas for the captured tables, so that jobs do not need schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The sixteen fields of a ticker message, in raw table column order.
TICK_SCHEMA = schema_of(
    sequence=LONG,  # Per-product message number; shared with other channels, so gaps are expected.
    trade_id=LONG,  # Per-product trade number; a gap indicates missing trades.
    price=DOUBLE,  # In the quote currency.
    last_size=DOUBLE,  # In the base currency.
    time=TIME,  # Event time of the trade.
    product_id=TEXT,  # BASE-QUOTE.
    side=TEXT,
    # Trailing statistics reported by the exchange.
    open_24h=DOUBLE,
    volume_24h=DOUBLE,
    low_24h=DOUBLE,
    high_24h=DOUBLE,
    volume_30d=DOUBLE,
    # Best bid and ask at the time of the trade.
    best_bid=DOUBLE,
    best_bid_size=DOUBLE,
    best_ask=DOUBLE,
    best_ask_size=DOUBLE,
)

# The raw trade table. `received_at` comes from the listener's clock and is never null.
TICKER_SCHEMA = schema_of(TICK_SCHEMA, received_at=TIME)

# Raw feed messages. `message_id` is unique and orders the messages within a connection.
FEED_MESSAGES_SCHEMA = schema_of(
    message_id=LONG,
    listener_id=LONG,
    connection_id=LONG,
    received_at=TIME,
    payload=TEXT,
)

# The additive measures of every rollup. VWAP is not additive, so it is derived from them.
SUMS_SCHEMA = schema_of(total_volume=DOUBLE, total_volume_price=DOUBLE, num_trades=LONG)

MINUTE_INCREMENTS_SCHEMA = schema_of(
    schema_of(minute=TIME, product_id=TEXT), SUMS_SCHEMA
)

PRODUCTS_SCHEMA = schema_of(
    product_id=TEXT, base_currency=TEXT, quote_currency=TEXT, status=TEXT
)

LISTENERS_SCHEMA = schema_of(
    listener_id=LONG,
    wss_url=TEXT,
    product_ids=ArrayType(TEXT),
    channels=ArrayType(TEXT),
)

# Trade ids are only unique within a product, so a trade needs a composite key.
TRADE_KEY = ("trade_id", "product_id")
