"""Test that payloads are decoded into typed ticks or rejected with the correct reason.

All payloads, valid or malformed, are synthetic.
"""

import json
import random

import pytest

from tests import odd_data
from tests.support import (
    assert_same_rows,
    parse_utc,
    make_df,
    make_messages,
    run_sql,
    make_tick,
    values,
)
from tickloom.functions import wire
from tickloom.ingest.census import profile_message_fields
from tickloom.ingest.decode import IS_TICK, decode_ticks, filter_product_messages
from tickloom.ingest.encode import encode_ticks
from tickloom.ingest.queries import tick_export
from tickloom.schemas import FEED_MESSAGES_SCHEMA, TICK_SCHEMA

STANDARD_PAYLOAD = (
    '{"type":"ticker","sequence":20116143321,"product_id":"AAA-ZUD","price":"101.25",'
    '"open_24h":"99.5","volume_24h":"609623.908","low_24h":"98.01","high_24h":"102",'
    '"volume_30d":"33031067.430","best_bid":"101.24","best_bid_size":"0.00011",'
    '"best_ask":"101.26","best_ask_size":"11.785","side":"sell",'
    '"time":"2024-03-01T08:28:44.945717Z","trade_id":60139705,"last_size":"0.25"}'
)


def feed(spark, *payloads):
    return make_df(spark, make_messages(*payloads), FEED_MESSAGES_SCHEMA)


def decode_payloads(spark, *payloads):
    return decode_ticks(feed(spark, *payloads)).orderBy("message_id").collect()


def make_ticker_payload(field_name: str, json_value: str) -> str:
    return f'{{"type": "ticker", "{field_name}": {json_value}}}'


def generate_mutations(texts, count, alphabet):
    rng = random.Random(5)
    for _ in range(count):
        text = rng.choice(texts)
        pos = rng.randrange(len(text) + 1)
        yield text[:pos] + rng.choice(["", *alphabet]) + text[
            pos + rng.choice([0, 0, 1, 2]) :
        ]


def test_decodes_all_fields_of_standard_ticker(spark):
    [row] = decode_payloads(spark, STANDARD_PAYLOAD)
    payload = json.loads(STANDARD_PAYLOAD)
    expected = {
        name: float(payload[name])
        for name in TICK_SCHEMA.names
        if isinstance(row[name], float)
    }
    assert len(expected) == 11
    expected |= {
        name: payload[name] for name in ("sequence", "trade_id", "product_id", "side")
    }
    assert {name: row[name] for name in TICK_SCHEMA.names} == expected | {
        "time": parse_utc("08:28:44.945717")
    }
    assert (row.message_type, row.reason, row.bad_fields) == ("ticker", None, None)


def test_standard_layout_fast_path_matches_full_parser(spark):
    payloads = [
        STANDARD_PAYLOAD.replace("03-01", "02-30"),
        *generate_mutations([STANDARD_PAYLOAD], 3000, '0099.-e",:x\\ '),
    ]
    # A leading space is insignificant in JSON but bypasses the fast path.
    parsed = decode_payloads(spark, *(f" {payload}" for payload in payloads))
    for actual, expected in zip(decode_payloads(spark, *payloads), parsed, strict=True):
        assert actual[5:] == expected[5:], actual.payload


@pytest.mark.parametrize(
    ("name", "accepted", "refused"),
    [
        (
            "trade_id",
            {
                "7": 7,
                '"007"': 7,
                "0": 0,
                "9223372036854775807": 2**63 - 1,
                "null": None,
            },
            [
                "-1",
                "1.0",
                "1e3",
                '"+1"',
                '" 1"',
                '"1\\n"',
                '"٣"',
                "9223372036854775808",
                "true",
            ],
        ),
        (
            "price",
            {
                "1.5": 1.5,
                "3": 3.0,
                '"-2.5e-1"': -0.25,
                '"+.5"': 0.5,
                "1E2": 100.0,
                "null": None,
            },
            [
                '""',
                '"NaN"',
                '"Infinity"',
                '"1e999"',
                "1e999",
                '"1,5"',
                '" 1"',
                '"1d"',
                "[1]",
                "{}",
            ],
        ),
        (
            "time",
            {
                '"2024-03-01T08:00:00Z"': parse_utc("08:00"),
                '"2024-03-01T08:00:00.5+02:00"': parse_utc("06:00:00.5"),
                '"2024-02-29T23:30:00-05:30"': parse_utc("05:00"),
            },
            [
                '"2024-03-01T08:00:00"',
                '"2023-02-29T08:00:00Z"',
                '"2024-03-01T25:00:00Z"',
                '"0000-06-01T08:00:00Z"',
                '"9999-12-31T23:00:00-05:00"',
                "17",
            ],
        ),
    ],
)
def test_field_conversion(spark, name, accepted, refused):
    rows = decode_payloads(
        spark, *(make_ticker_payload(name, value) for value in [*accepted, *refused])
    )
    expected = [(value, None) for value in accepted.values()] + [(None, name)] * len(
        refused
    )
    assert [(row[name], row.bad_fields) for row in rows] == expected


def test_rejection_reasons(spark):
    reasons = {
        None: "not_object",
        " ": "not_object",
        "invalid json": "not_object",
        '[{"type": "ticker"}]': "not_object",
        '{"type": "ticker"}{"type": "ticker"}': "not_object",
        '{"type": "ticker"}}': "not_object",
        '{"type": "ticker",}': "not_object",
        "{'type': 'ticker'}": "not_object",
        '{"type": "ticker", "other": NaN}': "not_object",
        '{"type": "ticker", "_mark": "1"} }': "not_object",
        " { } ": "no_type",
        '{"type": null}': "no_type",
        '{"type": ["ticker"]}': "no_type",
        '{"type": 1e999}': "no_type",
        '{"type": true}': "no_type",
        '{"type": "true"}': None,
        '{"type": "[7]"}': None,
        '{"Type": "ticker"}': "no_type",
        '{"inner": {"type": "ticker"}}': "no_type",
        '{"type": "ticker", "price": 1, "price": "x"}': "bad_field",
        '{"type": "ticker", "price": "x", "price": 1}': None,
        '{"type": "ticker", "Price": "x", "inner": {"price": "x"}, "_corrupt": 1}\r\n': None,
        '{"type": "match", "price": "x"}': None,
    }
    assert {
        row.payload: row.reason for row in decode_payloads(spark, *reasons)
    } == reasons


def test_bad_fields_are_sorted_by_name(spark):
    [row] = decode_payloads(
        spark, '{"type": "ticker", "time": 1, "sequence": "x", "best_ask": []}'
    )
    assert row.bad_fields == "best_ask,sequence,time"


def test_json_validation_matches_strict_parser(spark):
    def is_valid(text: str) -> bool:
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    nested = '{"type":"a","b":[1,{"c":null}],"d":"\\u00e9}"}'
    seeds = [nested, "[1, 2]", '"a"', "-1.5e3", "{}", "true"]
    texts = [
        *seeds,
        '1,"a":2',
        '1],"a":[2',
        "NaN",
        *generate_mutations(seeds, 3000, '{}[]",:\\ \n0e.a'),
    ]
    results = (
        feed(spark, *texts).selectExpr("payload", wire.is_json("payload")).collect()
    )
    assert [text for text, valid in results if valid != is_valid(text)] == []


def test_recognizes_message_type_with_unicode_escapes(spark):
    escaped = '{"type": "m\\u0061tch", "product_id": "A"}'
    other = '{"type": "x", "a": "match"}'
    assert values(
        filter_product_messages(feed(spark, escaped, other), ["match"]), "message_id"
    ) == [(1,)]


def test_field_profile_counts_duplicate_key_once_using_last_value(spark):
    profile_df = profile_message_fields(
        feed(spark, '{"type":"a","x":1,"x":null}', '{"type":"a","y":{"x":1}}')
    )
    assert values(profile_df, "field", "num_present", "num_null", "num_absent") == [
        ("type", 2, 0, 0),
        ("x", 1, 1, 1),
        ("y", 1, 0, 1),
    ]


def test_edge_case_ticks_round_trip(spark):
    ticks_df = make_df(
        spark, [*odd_data.ticks(300, seed=3), make_tick("09:00", 1e-300, 0.1 + 0.2)]
    )
    decoded_df = decode_ticks(encode_ticks(ticks_df)).filter(IS_TICK)
    assert values(decoded_df, *TICK_SCHEMA.names) == values(
        ticks_df, *TICK_SCHEMA.names
    )


def test_decoded_export_matches_raw_table(spark, sample_capture):
    decoded_df = (
        decode_ticks(tick_export(spark, sample_capture))
        .filter(IS_TICK)
        .select(*TICK_SCHEMA.names)
    )
    expected = run_sql(sample_capture, "SELECT * EXCLUDE (received_at) FROM ticker")
    assert_same_rows(decoded_df.toArrow(), expected)


def test_unquoted_numbers_are_validated_and_preserved_verbatim(spark):
    # These edge-case messages are synthetic.
    members = ['"trade_id":-0', '"product_id":1.50', '"price":1e2,"side":":1.0,"']
    members += ['"x":' + "9" * 1100, '"price":01.5']
    rows = make_messages(*(f'{{"type":"ticker",{member}}}' for member in members))
    decoded_df = decode_ticks(make_df(spark, rows, FEED_MESSAGES_SCHEMA))
    assert values(
        decoded_df, "message_id", "reason", "product_id", "price", "side"
    ) == [
        (1, "bad_field", None, None, None),
        (2, None, "1.50", None, None),
        (3, None, None, 100.0, ":1.0,"),
        (4, None, None, None, None),
        (5, "not_object", None, None, None),
    ]
