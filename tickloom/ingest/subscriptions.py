"""Validate subscription settings and filter messages by subscription."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tickloom.functions.trades import PRODUCT_ID_PATTERN
from tickloom.ingest.decode import filter_product_messages, with_parsed_body
from tickloom.operators.joins import join_summary
from tickloom.settings import Settings, SettingsError, validate_settings

# Maps each feed channel to the message types it delivers.
CHANNEL_TYPES = {
    "ticker": ("ticker",),
    "level2": ("snapshot", "l2update"),
    "matches": ("match",),
    "full": ("received", "open", "done"),
    "heartbeat": ("heartbeat",),
}

# Feed URLs must use a WebSocket scheme.
URL_PATTERN = "^wss?://"


def _sql_list(values: Sequence[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def _build_list_rules(
    column: str, item_name: str, valid_predicate: str
) -> dict[str, str]:
    non_null = f"array_compact({column})"
    return {
        f"no_{item_name}s": f"{column} IS NULL OR size({column}) = 0",
        f"repeated_{item_name}": f"size(array_distinct({non_null})) < size({non_null})",
        f"bad_{item_name}": f"exists({column}, entry -> entry IS NULL OR NOT entry {valid_predicate})",
    }


# Maps each rule name to a SQL predicate that is true when the rule is violated.
_SUBSCRIPTION_RULES = {
    **_build_list_rules("product_ids", "product", f"RLIKE r'{PRODUCT_ID_PATTERN}'"),
    **_build_list_rules(
        "channels", "channel", f"IN ({_sql_list(list(CHANNEL_TYPES))})"
    ),
}
_LISTENER_RULES = {
    "bad_url": f"wss_url IS NULL OR wss_url NOT RLIKE '{URL_PATTERN}'",
    **_SUBSCRIPTION_RULES,
}

_CHANNEL_SQL = "CASE {} END".format(
    " ".join(
        f"WHEN message_type IN ({_sql_list(types)}) THEN '{channel}'"
        for channel, types in CHANNEL_TYPES.items()
    )
)


def _violated_rules_sql(rules: Mapping[str, str]) -> str:
    checks = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return f"array_compact(array({checks}))"


def find_rule_violations(listeners: DataFrame) -> DataFrame:
    """Validate URLs, products and channels, returning one row per listener and violated rule."""
    return listeners.selectExpr(
        "listener_id", f"explode({_violated_rules_sql(_LISTENER_RULES)}) AS rule"
    )


def validate_subscription(spark: SparkSession, subscription: Settings) -> None:
    """Raise ``SettingsError`` if a listener's ``product_ids`` or ``channels`` violate a rule."""
    validate_settings(
        "subscription", subscription, {"product_ids": list, "channels": list}, {}
    )
    columns = [
        lit([str(entry) for entry in entries]).cast("array<string>").alias(name)
        for name, entries in subscription.items()
    ]
    violations = (
        spark.range(1)
        .select(*columns)
        .selectExpr(_violated_rules_sql(_SUBSCRIPTION_RULES))
        .first()[0]
    )
    if violations:
        raise SettingsError(f"subscription: {', '.join(violations)}")


def drop_unsubscribed(messages: DataFrame, subscription: Settings) -> DataFrame:
    """Drop data messages whose product or channel is not in ``subscription``.

    Control messages and undecodable payloads are kept so the sink can still skip or quarantine them.
    """
    channel = expr(_CHANNEL_SQL)
    product = col("product_id")
    is_subscribed = channel.isin(subscription["channels"]) & product.isin(
        subscription["product_ids"]
    )
    decoded = with_parsed_body(messages, "product_id")
    return decoded.filter(channel.isNull() | is_subscribed).select(*messages.columns)


def filter_subscribed_messages(messages: DataFrame, listeners: DataFrame) -> DataFrame:
    """Return the data messages whose product and channel match their listener's subscription."""
    message_types = [name for types in CHANNEL_TYPES.values() for name in types]
    data_messages = filter_product_messages(messages, message_types).selectExpr(
        "message_id", "listener_id", f"{_CHANNEL_SQL} AS channel", "product_id"
    )
    subscriptions = listeners.selectExpr(
        "listener_id",
        "explode(array_distinct(product_ids)) AS product_id",
        f"array_intersect(channels, array({_sql_list(list(CHANNEL_TYPES))})) AS channels",
    )
    return (
        join_summary(data_messages, subscriptions, ["listener_id", "product_id"])
        .filter("array_contains(channels, channel)")
        .select(*data_messages.columns)
    )
