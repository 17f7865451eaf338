"""Test the CLI end to end, from feed ingestion to chart data."""

import json
from pathlib import Path

import pytest

from tests.support import add_stream_file, parse_utc, make_messages, make_tick, values
from tickloom import cli
from tickloom.catalog import LIVE_VIEWS, QUERIES
from tickloom.schemas import FEED_MESSAGES_SCHEMA, TICK_SCHEMA


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def make_valid_tick_messages(*times: str, first_id: int) -> list[dict]:
    """Build synthetic ticker messages with every numeric payload field set to the message ID."""
    common_fields = {"type": "ticker", "product_id": "AAA-ZUD", "side": "buy"}
    payloads = [
        json.dumps(
            dict.fromkeys(TICK_SCHEMA.names, message_id)
            | common_fields
            | {"time": f"{parse_utc(time).isoformat()}Z"}
        )
        for message_id, time in enumerate(times, first_id)
    ]
    return make_messages(*payloads, first_id=first_id)


@pytest.fixture
def listen(run, tmp_path):
    """Return a helper that runs a listener on messages, writing to a directory named after the sink."""

    def ingest(rows: list[dict], sink: str = "table") -> Path:
        add_stream_file(tmp_path / f"{sink}-feed", rows, FEED_MESSAGES_SCHEMA)
        config = {
            "source": {"type": "parquet", "path": f"{tmp_path}/{sink}-feed"},
            "sink": {
                "type": sink,
                "path": f"{tmp_path}/{sink}",
                "quarantine": f"{tmp_path}/bad",
            },
            "checkpoint": f"{tmp_path}/{sink}-checkpoint",
        }
        (tmp_path / "listener.json").write_text(json.dumps(config))
        assert run("listen", tmp_path / "listener.json") == 0
        return tmp_path / sink

    return ingest


def test_batch_builds_and_live_view_share_tables(spark, run, listen, tmp_path):
    models_dir = tmp_path / "models"
    for i, command in enumerate([["build"], ["follow", "vwap_chain"]] * 2, 1):
        assert (
            run(
                *command,
                listen(make_valid_tick_messages(f"09:0{i}", first_id=i)),
                models_dir,
            )
            == 0
        )
    assert run("test", models_dir) == 0
    assert (
        run(
            "show",
            "vwap_chain",
            models_dir,
            "--as-of",
            parse_utc("09:06"),
            f"--output={tmp_path}/out",
        )
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "num_trades") == [(0,), (4,)]

    assert run("sql", models_dir, "SELECT * FROM vwap_5_minute") == 0
    input_tables = {
        Path(file).parents[3].name for file in spark.table("vwap_5_minute").inputFiles()
    }
    assert input_tables == {"mart", "per_minute"}


def test_follow_rejects_models_built_from_plain_parquet(run, tmp_path):
    add_stream_file(tmp_path / "plain", [make_tick("09:00")])
    run("build", tmp_path / "plain", tmp_path / "models")
    with pytest.raises(SystemExit, match="2"):
        run("follow", "vwap_chain", tmp_path / "plain", tmp_path / "models")


def test_compact_rejects_plain_parquet_directory(run, tmp_path):
    add_stream_file(tmp_path / "plain", [make_tick("09:00")])
    with pytest.raises(SystemExit, match="2"):
        run("compact", tmp_path / "plain")


def test_failed_data_tests_return_nonzero_exit_code(run, odd_capture, tmp_path):
    assert run("build", f"{odd_capture}/ticker.parquet", tmp_path) == 1


def test_run_prints_query_results(run, odd_capture, capsys):
    assert run("run", "subscription_rules_check", odd_capture) == 0
    assert "bad_url" in capsys.readouterr().out


def test_missing_config_file_is_a_usage_error(run, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("listen", tmp_path / "absent.toml")


def test_every_query_and_view_is_listed_and_documented(run, capsys):
    run("list")
    listed_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name in [*QUERIES, *LIVE_VIEWS]:
        assert name in listed_names
        assert f"`{name}`" in readme
