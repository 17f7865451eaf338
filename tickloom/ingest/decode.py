"""Decode message payloads into typed ticks, with a rejection reason for invalid messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions import wire
from tickloom.schemas import DOUBLE, LONG, TEXT, TICK_SCHEMA, TIME

TICKER_TYPE = "ticker"
ACKNOWLEDGEMENT_TYPE = "subscriptions"

IS_TICK = f"message_type = '{TICKER_TYPE}' AND reason IS NULL"
IS_REJECTED = "reason IS NOT NULL"

# Ticker fields in the order the exchange sends them, after `type`.
WIRE_FIELD_ORDER = (
    "sequence",
    "product_id",
    "price",
    "open_24h",
    "volume_24h",
    "low_24h",
    "high_24h",
    "volume_30d",
    "best_bid",
    "best_bid_size",
    "best_ask",
    "best_ask_size",
    "side",
    "time",
    "trade_id",
    "last_size",
)

# Patterns for the exchange's usual serialization of each data type.
_FAST_PATH_PATTERNS = {
    LONG: r"[1-9]\d{0,17}+",
    DOUBLE: r'"\d{1,18}+\.?+\d*+"',
    TIME: r'"[1-9]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z"',
    TEXT: r'"[\w-]*+"',
}
_CONVERTERS = {LONG: wire.as_id, DOUBLE: wire.as_number, TIME: wire.as_time, TEXT: str}


def with_parsed_body(
    messages: DataFrame, *string_fields: str, **fields: str
) -> DataFrame:
    """Add ``message_type``, a column for each of ``string_fields``, and a ``body`` struct of ``fields``.

    ``body`` is null unless the payload is a single JSON object. The other columns are null unless
    the corresponding field is a JSON string.
    """
    aliases = {"type": "message_type", **{name: name for name in string_fields}}
    body = wire.json_fields("payload", **dict.fromkeys(aliases, "string"), **fields)
    string_exprs = ", ".join(
        f"{_string_field_sql(name)} AS {alias}" for name, alias in aliases.items()
    )
    parsed_struct = wire.let("body", body, f"struct({string_exprs}, body AS body)")
    # Use a single-row generator: Catalyst would inline a plain expression into every downstream filter.
    return messages.selectExpr("*", f"inline(array({parsed_struct}))")


def _string_field_sql(name: str) -> str:
    return wire.json_string("payload", name, f"body.{name}")


def filter_product_messages(
    messages: DataFrame, message_types: Sequence[str], **fields: str
) -> DataFrame:
    """Return messages of the given types that have a product id, adding ``product_id`` and ``body``."""
    # Prefilter before parsing: a matching payload contains either the literal type or a Unicode escape.
    substrings = [*(f'"{name}"' for name in message_types), r"\u"]
    candidates = messages.filter(
        " OR ".join(f"contains(payload, r'{text}')" for text in substrings)
    )
    decoded = with_parsed_body(candidates, "product_id", **fields)
    return decoded.filter(decoded.message_type.isin(*message_types)).filter(
        "product_id IS NOT NULL"
    )


def _fast_path_decode_sql() -> str:
    """Build SQL that decodes a valid ticker in the exchange's usual layout, and is null otherwise.

    A single regex validates the whole payload, which then only needs to be split on quotes. This
    is much faster than parsing the JSON and validating each field.
    """
    members = "".join(
        f',"{name}":{_FAST_PATH_PATTERNS[TICK_SCHEMA[name].dataType]}'
        for name in WIRE_FIELD_ORDER
    )
    pattern = rf'^\{{"type":"{TICKER_TYPE}"{members}\}}\z'

    def build_field_sql(name: str) -> str:
        # The pattern and payload split on quotes at the same indexes. An unquoted id directly follows its key.
        key_index = pattern.split('"').index(name)
        return {
            LONG: f"bigint(btrim(pieces[{key_index + 1}], ':,'))",
            DOUBLE: f"double(pieces[{key_index + 2}])",
            TIME: wire.to_utc_ntz(
                f"try_cast(pieces[{key_index + 2}] AS timestamp_ltz)"
            ),
            TEXT: f"pieces[{key_index + 2}]",
        }[TICK_SCHEMA[name].dataType]

    fields = ", ".join(
        f"{build_field_sql(name)} AS {name}" for name in TICK_SCHEMA.names
    )
    tick = wire.let("pieces", "split(payload, '\"')", f"struct({fields})")
    validated = f"if(tick.time IS NOT NULL, {_decoded_struct_sql(repr(TICKER_TYPE), 'tick')}, NULL)"
    return f"if(payload RLIKE r'{pattern}', {wire.let('tick', tick, validated)}, NULL)"


def _fallback_decode_sql() -> str:
    """Build SQL that decodes any payload using full JSON parsing."""
    fields = ", ".join(
        f"{_CONVERTERS[f.dataType](f'body.{f.name}')} AS {f.name}" for f in TICK_SCHEMA
    )
    failures = ", ".join(
        f"if(body.{name} IS NOT NULL AND tick.{name} IS NULL, '{name}', NULL)"
        for name in sorted(TICK_SCHEMA.names)
    )
    rejected = _decoded_struct_sql("kind", "tick", "'bad_field'", "failures")
    result = f"if(failures = '', {_decoded_struct_sql('kind', 'tick')}, {rejected})"
    validated = wire.let("failures", f"concat_ws(',', {failures})", result)
    decoded_by_type = f"""CASE
        WHEN body IS NULL THEN {_decoded_struct_sql(reason="'not_object'")}
        WHEN kind IS NULL THEN {_decoded_struct_sql(reason="'no_type'")}
        WHEN kind = '{TICKER_TYPE}' THEN {wire.let("tick", f"struct({fields})", validated)}
        ELSE {_decoded_struct_sql("kind")}
    END"""
    body = wire.json_fields(
        "payload", **dict.fromkeys(["type", *TICK_SCHEMA.names], "string")
    )
    return wire.let(
        "body", body, wire.let("kind", _string_field_sql("type"), decoded_by_type)
    )


def _decoded_struct_sql(
    message_type: str = "NULL",
    tick: str = "NULL",
    reason: str = "NULL",
    bad_fields: str = "NULL",
) -> str:
    error_fields = f"{reason} AS reason, {bad_fields} AS bad_fields"
    return f"struct({message_type} AS message_type, {tick} AS tick, {error_fields})"


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Add the message type, the sixteen typed fields (for tickers) and any rejection reason.

    ``reason`` is ``not_object`` if the payload is not a single JSON object, ``no_type`` if it has
    no string ``type``, and ``bad_field`` if any ticker field fails conversion, in which case
    ``bad_fields`` lists those fields. Missing fields, unknown keys and other message types are
    not errors. Filter the result with :data:`IS_TICK` and :data:`IS_REJECTED`.
    """
    decode_expr = (
        f"inline(array(coalesce({_fast_path_decode_sql()}, {_fallback_decode_sql()})))"
    )
    return messages.selectExpr("*", decode_expr).select(
        *messages.columns, "message_type", "tick.*", "reason", "bad_fields"
    )
