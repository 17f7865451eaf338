"""Output sinks for listener messages. Sinks are looked up by type name in an extensible registry."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from tickloom.functions import wire
from tickloom.ingest.decode import (
    ACKNOWLEDGEMENT_TYPE,
    IS_REJECTED,
    IS_TICK,
    with_parsed_body,
)
from tickloom.ingest.tables import (
    LISTENED_TICKS,
    decode_for_storage,
    quarantine_table,
    raw_table,
    store_ticks,
)
from tickloom.operators.layout import repartition_if_small
from tickloom.schemas import TICK_SCHEMA
from tickloom.settings import Settings, SettingsError, validate_settings, resolve_type
from tickloom.storage.filesystem import FileSystem
from tickloom.storage.scratch import cached
from tickloom.storage.table import Load


class Sink(ABC):
    """Base class for sinks, which receive each micro-batch as a DataFrame and write it in parallel.

    Subclasses declare their settings in ``required`` and ``optional``, and may override
    :meth:`validate` to add checks beyond type validation.
    """

    required: ClassVar[Mapping[str, type]] = {}
    optional: ClassVar[Mapping[str, type]] = {}

    def __init__(self, settings: Settings):
        self.settings = settings

    def validate(self) -> None:
        """Raise :class:`~tickloom.settings.SettingsError` if the settings are invalid."""
        validate_settings(
            "sink", self.settings, {"type": str, **self.required}, self.optional
        )

    def open(self, spark: SparkSession) -> None:
        """Initialize the sink. Called once, before the first write."""

    @abstractmethod
    def write(self, messages: DataFrame, batch_id: Load) -> None:
        """Write one micro-batch. The same ``batch_id`` may be retried after a failure."""

    def close(self) -> None:
        """Release resources. Called once on shutdown, even after an error."""


_SINKS: dict[str, type[Sink]] = {}


def register_sink(name: str) -> Callable[[type[Sink]], type[Sink]]:
    """Return a class decorator that registers a sink under ``name``."""

    def register(sink_cls: type[Sink]) -> type[Sink]:
        _SINKS[name] = sink_cls
        return sink_cls

    return register


def create_sink(settings: Settings) -> Sink:
    """Create and validate the sink configured by ``settings``, without opening it."""
    sink = resolve_type("sink", settings, _SINKS)(settings)
    sink.validate()
    return sink


def dry_run(messages: DataFrame, sinks: Mapping[str, Settings]) -> DataFrame:
    """Validate each named sink's settings and count its input messages, without opening it.

    Returns:
        One row per sink with ``sink``, ``accepted`` and any validation error in ``problem``. Valid
        sinks also get ``num_ticks`` and ``num_rejected``. If no sink is valid, ``messages`` is not
        scanned.
    """

    def get_validation_error(settings: Settings) -> str | None:
        try:
            create_sink(settings)
        except SettingsError as error:
            return str(error)
        return None

    errors = {name: get_validation_error(settings) for name, settings in sinks.items()}
    message_counts = (None, None)
    if None in errors.values():
        count_exprs = (f"count_if({IS_TICK})", f"count_if({IS_REJECTED})")
        message_counts = decode_for_storage(messages).selectExpr(*count_exprs).first()
    rows = [
        (
            (name, False, error, None, None)
            if error
            else (name, True, None, *message_counts)
        )
        for name, error in errors.items()
    ]
    schema = "sink string, accepted boolean, problem string, num_ticks long, num_rejected long"
    return messages.sparkSession.createDataFrame(rows, schema)


@register_sink("table")
class TableSink(Sink):
    """Appends decoded ticks to the raw table at ``path`` with exactly-once semantics."""

    required = {"path": str, "quarantine": str}

    def open(self, spark: SparkSession) -> None:
        self.raw = raw_table(spark, self.settings["path"], LISTENED_TICKS)
        self.raw.mark(Load("created"))
        self.quarantine = quarantine_table(spark, self.settings["quarantine"])

    def write(self, messages: DataFrame, batch_id: Load) -> None:
        store_ticks(messages, self.raw, self.quarantine, batch_id)


@register_sink("connector")
class ConnectorSink(Sink):
    """Appends decoded ticks through any Spark data source, such as ``jdbc`` for a database.

    The target does not track batch IDs, so a retried batch can be written twice. Use ``message_id``
    to distinguish these duplicates from repeated trades.
    """

    required = {"format": str, "options": Mapping, "quarantine": str}

    def validate(self) -> None:
        super().validate()
        option_names = {name.lower() for name in self.settings["options"]}
        if self.settings["format"] == "jdbc" and not {"url", "dbtable"} <= option_names:
            raise SettingsError(
                "sink: 'options' of a jdbc connector need 'url' and 'dbtable'"
            )

    def open(self, spark: SparkSession) -> None:
        self.quarantine = quarantine_table(spark, self.settings["quarantine"])

    def write(self, messages: DataFrame, batch_id: Load) -> None:
        with cached(decode_for_storage(repartition_if_small(messages))) as decoded:
            self.quarantine.add(decoded.filter(IS_REJECTED), batch_id)
            writer = (
                decoded.filter(IS_TICK)
                .select(*LISTENED_TICKS.names)
                .write.mode("append")
            )
            writer.format(self.settings["format"]).options(
                **self.settings["options"]
            ).save()


@register_sink("database")
class DatabaseSink(Sink):
    """Inserts the sixteen ticker fields into a JDBC table with at-least-once semantics.

    The nested ``settings`` are passed through as JDBC options, except for ``protocol``, which
    selects the database type. Its JDBC driver must be on the classpath. A message that fails to
    decode stops the listener; use the ``connector`` sink to quarantine such messages instead.
    """

    required = {"host": str, "port": int, "database": str, "table": str, "user": str}
    optional = {"password": str, "settings": Mapping}

    def validate(self) -> None:
        super().validate()
        if not 0 < self.settings["port"] < 2**16:
            raise SettingsError("sink: 'port' must be from 1 to 65535")

    def options(self) -> dict[str, str]:
        """Build the options for Spark's JDBC writer."""
        config = self.settings
        extra = dict(self.settings.get("settings", {}))
        server = (
            f"{extra.pop('protocol', 'postgresql')}://{config['host']}:{config['port']}"
        )
        credentials = {
            name: config[name] for name in ("user", "password") if name in config
        }
        target = {
            "url": f"jdbc:{server}/{config['database']}",
            "dbtable": config["table"],
        }
        return extra | credentials | target

    def write(self, messages: DataFrame, batch_id: Load) -> None:
        with cached(decode_for_storage(repartition_if_small(messages))) as decoded:
            if (
                invalid := decoded.filter(IS_REJECTED)
                .select("message_id", "reason")
                .first()
            ):
                raise ValueError(
                    f"message {invalid.message_id} cannot be typed: {invalid.reason}"
                )
            writer = (
                decoded.filter(IS_TICK).select(*TICK_SCHEMA.names).write.mode("append")
            )
            writer.format("jdbc").options(**self.options()).save()


@register_sink("file")
class JsonLinesSink(Sink):
    """Archives all JSON messages except acknowledgements as JSON Lines under ``path``."""

    required = {"path": str, "quarantine": str}

    def open(self, spark: SparkSession) -> None:
        self.files = FileSystem(spark, self.settings["path"])
        self.quarantine = quarantine_table(spark, self.settings["quarantine"])

    def write(self, messages: DataFrame, batch_id: Load) -> None:
        is_malformed = expr(f"body IS NULL AND NOT {wire.is_json('payload')}")
        validated = (
            with_parsed_body(repartition_if_small(messages))
            .filter(f"message_type IS DISTINCT FROM '{ACKNOWLEDGEMENT_TYPE}'")
            .select(*messages.columns, when(is_malformed, "not_json").alias("reason"))
        )
        with cached(validated):
            self._archive(validated.filter("reason IS NULL"), batch_id)
            rejected = validated.filter(IS_REJECTED).withColumn("bad_fields", lit(None))
            self.quarantine.add(rejected, batch_id)

    def _archive(self, messages: DataFrame, batch_id: Load) -> None:
        root = self.settings["path"]
        target_dir = f"{root}/{batch_id.folder_name}"
        staging_dir = f"{root}/_drafts/{uuid4().hex}"
        if not self.files.exists(target_dir):
            # Safe to replace: in valid JSON, a raw line break can only be whitespace between tokens.
            lines = messages.selectExpr(
                r"replace(replace(payload, '\n', ' '), '\r', ' ')"
            )
            lines.write.text(staging_dir)
            self.files.publish(staging_dir, target_dir)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the file sink's output, with each line's message type, product ID and raw timestamp."""
    lines = spark.read.text(path, recursiveFileLookup=True).toDF("payload")
    return with_parsed_body(lines, "product_id", "time").selectExpr(
        "payload AS line", "message_type", "product_id", "time AS time_text"
    )
