"""Listener that streams feed messages from a configured source to a sink."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tickloom.ingest.sinks import create_sink
from tickloom.ingest.subscriptions import validate_subscription, drop_unsubscribed
from tickloom.settings import Settings, validate_settings
from tickloom.sources.feed import source_reader
from tickloom.streaming.runner import await_query, start_foreach_batch


def run_listener(spark: SparkSession, settings: Settings) -> None:
    """Stream messages from the source to the sink, validating all settings before reading.

    ``source`` and ``sink`` each contain a ``type`` and its settings; the source may also contain
    a ``subscription``. ``checkpoint`` is a shared folder that stores progress so a later run can
    resume. If ``every`` sets a trigger interval, such as ``"10 seconds"``, the call runs until
    interrupted; otherwise it returns after processing all available messages.
    """
    required = {"source": Mapping, "sink": Mapping, "checkpoint": str}
    validate_settings("listener", settings, required, {"every": str})
    read_source = source_reader(settings["source"])
    sink = create_sink(settings["sink"])
    subscription = settings["source"].get("subscription")
    if subscription is not None:
        validate_subscription(spark, subscription)

    messages = read_source(spark, settings["source"])
    if subscription is not None:
        messages = drop_unsubscribed(messages, subscription)
    try:
        sink.open(spark)
        await_query(
            start_foreach_batch(
                messages, settings["checkpoint"], sink.write, settings.get("every")
            )
        )
    finally:
        sink.close()
