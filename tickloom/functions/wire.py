"""Strict parsing of feed JSON using only built-in expressions.

Spark's JSON parser and casts are permissive: the parser ignores content after the first value,
and casts accept padding, ``NaN`` and timestamps without a zone. These helpers reject such input.
They take and return SQL strings, so a wide projection can be built in one call.
"""

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '_corrupt'
)"""
_EMPTY_OBJECT = r"^\s*+\{\s*+\}"
_FINAL_BRACE = r"\}[ \t\r\n]*+\z"
_NON_STRING_PREFIX = r'^(?:[-\d\[{"]|true|false)'

# The parser reformats unquoted numbers other than short integers, and rejects very long ones.
_LOSSY_NUMBER_CANDIDATE = r"[:,\[]\s*+(?:-0|-?\d++[.eE][\deE+-]++|-?\d{19,}+)\s*+[,}\]]"
_LOSSLESS_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])'
_NEXT_LOSSY_NUMBER = rf"\G((?:{_LOSSLESS_TOKEN})*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}}\]])"

_DIGITS = r"^\d+\z"
_DECIMAL = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_ISO_MINUTE_PREFIX = r"^\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def json_fields(text: str, **fields: str) -> str:
    """Parse the given top-level fields into a struct, or null unless ``text`` is one JSON object.

    Declare each field as ``string``, which stores any value as text, or ``variant``, which
    preserves the JSON type. Duplicate keys resolve to the last value. Numbers keep their original
    text unless a variant field is requested.

    To detect trailing content, a sentinel is inserted before the final brace: the parser reaches
    it only if the first object spans the whole input. The sentinel is a hash of the input, so
    the input cannot spoof it.
    """
    sentinel = f"string(xxhash64({text}))"
    separator = f"if({text} RLIKE r'{_EMPTY_OBJECT}', '', ',')"
    suffix = f"""concat({separator}, '"_mark":"', {sentinel}, '"}}')"""
    quoted_json = f"""regexp_replace({text}, r'{_NEXT_LOSSY_NUMBER}', '$1"$2"')"""
    lossless_json = (
        f"if({text} RLIKE r'{_LOSSY_NUMBER_CANDIDATE}', {quoted_json}, {text})"
    )
    source_json = text if "variant" in fields.values() else lossless_json
    json_with_sentinel = f"regexp_replace({source_json}, r'{_FINAL_BRACE}', {suffix})"
    field_types = {**fields, "_mark": "string", "_corrupt": "string"}
    schema = ", ".join(f"{name} {data_type}" for name, data_type in field_types.items())
    return let(
        "parsed",
        f"from_json({json_with_sentinel}, '{schema}', {_STRICT_JSON_OPTIONS})",
        f"if(parsed._corrupt IS NULL AND parsed._mark = {sentinel}, parsed, NULL)",
    )


def is_json(text: str) -> str:
    """Check whether ``text`` is exactly one JSON value of any type. The result is never null."""
    # Only a single value is valid both as an object member's value and as the contents of an array.
    in_object = json_fields(f"""concat('{{"value":', {text}, '}}')""")
    in_array = json_fields(f"""concat('{{"values":[', {text}, ']}}')""")
    return f"({in_object} IS NOT NULL AND {in_array} IS NOT NULL)"


def json_string(text: str, name: str, value: str) -> str:
    """Return ``value`` if field ``name`` of ``text`` is a JSON string, otherwise null.

    ``value`` is that field as parsed by :func:`json_fields`. Variant parsing is slow, so it runs
    only for values that look like another JSON type.
    """
    json_type = f"schema_of_variant({json_fields(text, **{name: 'variant'})}.{name})"
    return f"if({value} RLIKE r'{_NON_STRING_PREFIX}' AND {json_type} <> 'STRING', NULL, {value})"


def as_id(text: str) -> str:
    """Cast a digits-only string to bigint, or null on invalid input or overflow."""
    return f"if({text} RLIKE r'{_DIGITS}', try_cast({text} AS bigint), NULL)"


def as_number(text: str) -> str:
    """Cast a finite decimal with optional sign and exponent to double, or null if invalid."""
    number = f"if({text} RLIKE r'{_DECIMAL}', try_cast({text} AS double), NULL)"
    return let("number", number, "if(abs(number) < double('Infinity'), number, NULL)")


def as_time(text: str) -> str:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset to UTC ``timestamp_ntz``, or null if invalid."""
    with_seconds = f"""CASE
        WHEN {text} RLIKE r'{_ISO_MINUTE_PREFIX}{_SECONDS}{_ZONE}' THEN {text}
        WHEN {text} RLIKE r'{_ISO_MINUTE_PREFIX}{_ZONE}'
            THEN regexp_replace({text}, r'{_ISO_MINUTE_PREFIX}', '$0:00')
    END"""
    timestamp = to_utc_ntz(f"try_cast({with_seconds} AS timestamp_ltz)")
    # An offset can push a timestamp outside years 1-9999, leaving it with no valid date partition.
    return let("moment", timestamp, "if(year(moment) BETWEEN 1 AND 9999, moment, NULL)")


def to_utc_ntz(timestamp: str) -> str:
    """Convert a timestamp to UTC ``timestamp_ntz``, regardless of the session time zone."""
    return f"timestamp_ntz'1970-01-01' + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND"
