"""Command-line interface for running jobs from a shell or scheduler.

The exit status is 0 on success, 1 if a data test failed or the alert is firing, and 2 if the
arguments or settings are invalid or a job was rejected because it would lose or duplicate rows.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from tickloom.catalog import LIVE_VIEWS, QUERIES
from tickloom.ingest.listener import run_listener
from tickloom.ingest.replay import read_archive, replay_messages
from tickloom.ingest.tables import (
    LISTENED_TICKS,
    follow_ticks,
    open_ticks,
    quarantine_table,
    raw_table,
    read_ticks,
)
from tickloom.monitoring.freshness import FIRING, check_staleness
from tickloom.plans.build import build_models, open_models, run_data_tests
from tickloom.plans.stored import StoredModels
from tickloom.plans.views import register_stored_views, register_views
from tickloom.repair.trades import merge_backfill
from tickloom.repair.upkeep import expire_and_compact
from tickloom.schemas import FEED_MESSAGES_SCHEMA, TICKER_SCHEMA
from tickloom.session import build_session
from tickloom.settings import SettingsError, load_settings
from tickloom.sources.files import stream_files
from tickloom.storage.manifest import ConflictError
from tickloom.storage.scratch import cached, scratch_scope
from tickloom.storage.table import Load, Table
from tickloom.streaming.runner import await_query
from tickloom.streaming.vwap import ClosedVwapView


def _deliver(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)


def _report_check_results(
    results: DataFrame, failure_condition: str, args: Namespace
) -> int:
    with cached(results):
        _deliver(results, args)
        return 0 if results.filter(failure_condition).isEmpty() else 1


def _list(_: Namespace) -> None:
    """List the available queries and live views."""
    for title, entries in {"Queries": QUERIES, "Live views": LIVE_VIEWS}.items():
        print(f"{title}:")
        for name, entry in entries.items():
            print(f"  {name:<30}{inspect.getdoc(entry).splitlines()[0]}")


def _run(args: Namespace) -> None:
    """Run a query on a capture."""
    _deliver(QUERIES[args.query](build_session(), args.capture), args)


def _listen(args: Namespace) -> None:
    """Stream feed messages from a source to a sink."""
    settings = load_settings(args.config)
    run_listener(build_session(), settings)


def _open_existing_table(path: str) -> Table:
    table = raw_table(build_session(), path, LISTENED_TICKS)
    if not table.exists():
        raise SettingsError(f"{path} is not a table that a listener has written")
    return table


def _replay(args: Namespace) -> None:
    """Append archived trades that are missing from the raw table."""
    raw = _open_existing_table(args.raw)
    quarantine = quarantine_table(raw.spark, args.quarantine)
    _deliver(
        replay_messages(read_archive(raw.spark, args.archive), raw, quarantine), args
    )


def _backfill(args: Namespace) -> None:
    """Upsert refetched trades into the raw table, applying each input folder only once."""
    raw = _open_existing_table(args.raw)
    unidentified = Table(raw.spark, args.unidentified, TICKER_SCHEMA)
    merge_backfill(
        raw, read_ticks(raw.spark, args.fetched), unidentified, Load(args.fetched)
    )


def _compact(args: Namespace) -> None:
    """Compact small files in all but the latest date partition of the raw table."""
    raw = _open_existing_table(args.raw)
    latest_day = max(raw.days(), default=None)
    if days := raw.fragmented_days() - {latest_day}:
        raw.compact(days)


def _run_maintenance(args: Namespace) -> None:
    """Expire old partitions, compact the rest, and print the folders a retention job may delete."""
    raw = _open_existing_table(args.raw)
    expire_and_compact(raw, timedelta(hours=args.hours), args.as_of)
    for folder in raw.superseded_folders():
        print(folder)


def _build(args: Namespace) -> int:
    """Rebuild the models and run their data tests."""
    models = build_models(open_ticks(build_session(), args.raw), args.root, args.as_of)
    return _report_check_results(run_data_tests(models), "NOT passed", args)


def _test(args: Namespace) -> int:
    """Run the data tests on batch or live models without rebuilding them."""
    spark = build_session()
    if not StoredModels(spark, args.root).staging.exists():
        raise SettingsError(f"{args.root} holds no models")
    return _report_check_results(
        run_data_tests(open_models(spark, args.root)), "NOT passed", args
    )


def _alert(args: Namespace) -> int:
    """Check that a message arrived within the last minute."""
    status = check_staleness(
        read_ticks(build_session(), args.raw), args.as_of or _parse_timestamp("now")
    )
    return _report_check_results(status, f"state = '{FIRING}'", args)


def _sql(args: Namespace) -> None:
    """Run a SQL statement on stored models, or on a raw table and the models derived from it."""
    spark = build_session()
    if not register_stored_views(spark, args.tables, args.as_of):
        register_views(read_ticks(spark, args.tables), args.as_of)
    _deliver(spark.sql(args.statement), args)


def _follow(args: Namespace) -> None:
    """Incrementally update a live view."""
    spark = build_session()
    view = LIVE_VIEWS[args.view](spark, args.root)
    if view.follows_feed:
        source = stream_files(spark, args.source, FEED_MESSAGES_SCHEMA)
    else:
        source = follow_ticks(spark, args.source)
    view.catch_up(source)
    if args.every:
        await_query(view.start(source, args.every))


def _finish(args: Namespace) -> None:
    """Mark a closed_vwap view's stream as ended and flush its pending results."""
    ClosedVwapView(build_session(), args.root).finish()


def _show(args: Namespace) -> None:
    """Read a live view."""
    read_view = LIVE_VIEWS[args.view](build_session(), args.root).read
    if args.as_of and "as_of" not in inspect.signature(read_view).parameters:
        raise SettingsError(f"{args.view} is no chart and takes no --as-of")
    _deliver(read_view(args.as_of) if args.as_of else read_view(), args)


def _parse_timestamp(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


_ARGUMENTS = {
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name that `list` shows",
    },
    "view": {
        "choices": LIVE_VIEWS,
        "metavar": "view",
        "help": "a name that `list` shows",
    },
    "capture": {"help": "a folder with ticker.parquet and the other captured tables"},
    "config": {"help": "the listener's settings: a .toml, .yaml or .json file"},
    "raw": {"help": "the raw trade table"},
    "archive": {"help": "a folder of archived messages as JSON lines"},
    "quarantine": {"help": "the table for unreadable messages"},
    "fetched": {"help": "Parquet files of refetched trades"},
    "unidentified": {"help": "the table for rows without a product or trade id"},
    "source": {
        "help": "the raw trade table, or Parquet feed messages if the view follows those"
    },
    "root": {"help": "the folder that holds the job's tables"},
    "tables": {"help": "the root of built or live models, or the raw trade table"},
    "hours": {
        "type": float,
        "help": "keep the days that ended less than this many hours ago",
    },
    "statement": {"help": "Spark SQL"},
    "--as-of": {
        "type": _parse_timestamp,
        "help": "`now` or an ISO time; UTC unless it names a zone",
    },
    "--every": {"help": "keep running, with a batch this often, such as '10 seconds'"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to print (default: 50)",
    },
}
_OUTPUT_OPTIONS = ("--output", "--rows")

_COMMANDS: dict[str, tuple[Callable[[Namespace], int | None], Sequence[str]]] = {
    "list": (_list, ()),
    "run": (_run, ("query", "capture", *_OUTPUT_OPTIONS)),
    "listen": (_listen, ("config",)),
    "replay": (_replay, ("archive", "raw", "quarantine", *_OUTPUT_OPTIONS)),
    "backfill": (_backfill, ("fetched", "raw", "unidentified")),
    "compact": (_compact, ("raw",)),
    "upkeep": (_run_maintenance, ("raw", "hours", "--as-of")),
    "build": (_build, ("raw", "root", "--as-of", *_OUTPUT_OPTIONS)),
    "test": (_test, ("root", *_OUTPUT_OPTIONS)),
    "alert": (_alert, ("raw", "--as-of", *_OUTPUT_OPTIONS)),
    "sql": (_sql, ("tables", "statement", "--as-of", *_OUTPUT_OPTIONS)),
    "follow": (_follow, ("view", "source", "root", "--every")),
    "finish": (_finish, ("root",)),
    "show": (_show, ("view", "root", "--as-of", *_OUTPUT_OPTIONS)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse ``argv``, run the selected command and return its exit status."""
    parser = ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with nullcontext() if args.action is _list else scratch_scope(build_session()):
            return args.action(args) or 0
    except (SettingsError, ConflictError) as error:
        parser.error(str(error))
