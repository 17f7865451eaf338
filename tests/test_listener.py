"""Test the listener's settings, sources, sinks and archive loading.

All payloads, valid or malformed, are synthetic.
"""

import json
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    SimulatedCrash,
    add_stream_file,
    parse_utc,
    make_messages,
    run_sql,
    values,
)
from tickloom.ingest.listener import run_listener
from tickloom.ingest.queries import listen_to_files
from tickloom.ingest.sinks import Sink, create_sink, register_sink
from tickloom.schemas import FEED_MESSAGES_SCHEMA
from tickloom.settings import SettingsError, load_settings
from tickloom.sources.feed import kafka_messages

ACKNOWLEDGEMENT = '{"type": "subscriptions"}'


def make_ticker_payload(
    trade_id: int | None, product: str = "AAA-ZUD", price: str = "1.5"
) -> str:
    fields = {"trade_id": trade_id, "product_id": product, "price": price}
    return json.dumps({"type": "ticker", "time": "2024-03-01T09:00:00Z", **fields})


@pytest.fixture
def settings(tmp_path: Path) -> dict:
    return {
        "source": {"type": "parquet", "path": f"{tmp_path}/feed", "batch_files": 1},
        "sink": {
            "type": "table",
            "path": f"{tmp_path}/out",
            "quarantine": f"{tmp_path}/bad",
        },
        "checkpoint": f"{tmp_path}/checkpoint",
    }


@pytest.fixture
def calls() -> list:
    """Register a ``recorder`` sink and return the list that records its lifecycle calls."""
    recorded_calls = []

    @register_sink("recorder")
    class RecordingSink(Sink):
        optional = {"fail": bool}

        def open(self, spark):
            recorded_calls.append("open")

        def write(self, batch_df, batch_id):
            if self.settings.get("fail"):
                raise SimulatedCrash
            recorded_calls.append((batch_id.number, batch_df.count()))

        def close(self):
            recorded_calls.append("close")

    return recorded_calls


@pytest.mark.parametrize(
    ("section", "change", "complaint"),
    [
        ("source", {"type": "socket"}, "type 'socket' is not one of"),
        ("source", {"batch_files": "2"}, "must be of type int"),
        ("source", {"batch_files": 0}, "at least 1"),
        (
            "source",
            {"subscription": {"product_ids": ["AAA-ZUD"]}},
            "'channels' is required",
        ),
        (
            "source",
            {"subscription": {"product_ids": ["a"], "channels": []}},
            "bad_product, no_ch",
        ),
        ("sink", {"type": "printer"}, "type 'printer' is not one of"),
        ("sink", {"type": "file", "path": ""}, "'path' is required"),
        ("sink", {"port": 1}, "'port' is not a setting"),
    ],
)
def test_invalid_settings_are_rejected_before_any_write(
    spark, tmp_path, settings, section, change, complaint
):
    settings[section] |= change
    with pytest.raises(SettingsError, match=complaint):
        run_listener(spark, settings)
    assert not list(tmp_path.iterdir())


def test_missing_section_is_rejected(spark, settings):
    del settings["sink"]
    with pytest.raises(SettingsError, match="'sink' is required"):
        run_listener(spark, settings)


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("a.toml", "[sink]\nport = 1"),
        ("a.json", '{"sink": {"port": 1}}'),
        ("a.yml", "sink:\n port: 1"),
    ],
)
def test_load_settings_parses_valid_and_rejects_malformed_files(tmp_path, name, text):
    settings_path = tmp_path / name
    settings_path.write_text(text)
    assert load_settings(str(settings_path)) == {"sink": {"port": 1}}
    settings_path.write_text("{[")
    with pytest.raises(SettingsError):
        load_settings(str(settings_path))


@pytest.mark.parametrize("capture", ["sample_capture", "odd_capture", "empty_capture"])
def test_archived_lines_match_valid_payloads(spark, request, capture):
    def parse_payload(payload: str | None) -> tuple | None:
        try:
            parsed = json.loads(payload, parse_constant=int)
        except (TypeError, ValueError):
            return None
        body = parsed if isinstance(parsed, dict) else {}
        fields = [body.get(name) for name in ("type", "product_id", "time")]
        return json.dumps(parsed), *(
            field if isinstance(field, str) else None for field in fields
        )

    capture_dir = request.getfixturevalue(capture)
    payloads = run_sql(capture_dir, "SELECT payload FROM feed_messages")[
        "payload"
    ].to_pylist()
    expected = [
        row for row in map(parse_payload, payloads) if row and row[1] != "subscriptions"
    ]
    actual = [
        (parse_payload(row.line)[0], *row[1:])
        for row in listen_to_files(spark, capture_dir).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_sink_is_opened_written_and_closed(spark, tmp_path, settings, calls):
    add_stream_file(tmp_path / "feed", make_messages("a", None), FEED_MESSAGES_SCHEMA)
    add_stream_file(tmp_path / "feed", make_messages("b"), FEED_MESSAGES_SCHEMA)
    run_listener(spark, settings | {"sink": {"type": "recorder"}})
    assert calls == ["open", (0, 2), (1, 1), "close"]


def test_sink_is_closed_after_an_error(spark, tmp_path, settings, calls):
    add_stream_file(tmp_path / "feed", make_messages("a"), FEED_MESSAGES_SCHEMA)
    with pytest.raises(StreamingQueryException):
        run_listener(spark, settings | {"sink": {"type": "recorder", "fail": True}})
    assert calls == ["open", "close"]


def test_kafka_record_order_is_preserved_within_partition(spark):
    timestamp = parse_utc("09:00").replace(tzinfo=UTC)
    kafka_df = spark.createDataFrame(
        [(0, 7, timestamp, b"a"), (1, 7, timestamp, b"b"), (1, 8, timestamp, None)],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    assert values(kafka_messages(kafka_df, listener_id=3)) == [
        (7, 3, 0, parse_utc("09:00"), "a"),
        (2**48 + 7, 3, 1, parse_utc("09:00"), "b"),
        (2**48 + 8, 3, 1, parse_utc("09:00"), None),
    ]


# The host and user are dummy values.
DATABASE_SETTINGS = dict(
    type="database", host="db", port=5432, database="d", table="t", user="u"
)


@pytest.mark.parametrize(
    "wrong",
    [{"database": ""}, {"port": "5432"}, {"port": 0}, {"port": True}, {"schema": "s"}],
)
def test_invalid_database_settings_are_rejected_before_any_read(spark, tmp_path, wrong):
    source = {"type": "parquet", "path": f"{tmp_path}/absent"}
    with pytest.raises(SettingsError, match=f"sink: '{next(iter(wrong))}'"):
        run_listener(
            spark,
            {
                "source": source,
                "sink": DATABASE_SETTINGS | wrong,
                "checkpoint": str(tmp_path),
            },
        )


def test_database_settings_map_to_jdbc_options():
    sink = create_sink(
        DATABASE_SETTINGS | {"settings": {"protocol": "mysql", "batchsize": 9}}
    )
    assert sink.options() == dict(
        url="jdbc:mysql://db:5432/d", dbtable="t", user="u", batchsize=9
    )


def test_jdbc_connector_requires_dbtable():
    with pytest.raises(SettingsError, match="dbtable"):
        create_sink(
            dict(type="connector", format="jdbc", options={"url": "u"}, quarantine="q")
        )
