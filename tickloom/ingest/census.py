"""Field profiling per message type, for detecting schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, from_json

from tickloom.ingest.decode import with_parsed_body
from tickloom.storage.scratch import materialize


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level keys of each message type.

    Returns present, null and absent counts, and first-seen and last-seen timestamps. A feed has
    few distinct layouts, so messages are pre-aggregated by layout and keys are exploded once per
    layout rather than once per message.
    """
    layout_counts = (
        with_parsed_body(messages)
        .filter("message_type IS NOT NULL")
        # This map retains all entries for duplicate keys, in their original order.
        .withColumn("entries", from_json("payload", "map<string, string>"))
        .groupBy(
            "message_type",
            expr("map_keys(entries) AS names"),
            expr("transform(map_values(entries), value -> value IS NULL) AS nulls"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    is_last_occurrence = "place = size(names) - array_position(reverse(names), field)"
    field_stats = materialize(
        layout_counts.selectExpr("*", "posexplode(names) AS (place, field)")
        .filter(is_last_occurrence)
        .groupBy("message_type", "field")
        .agg(
            F.sum("messages").alias("num_present"),
            expr("sum(if(nulls[place], messages, 0))").alias("num_null"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    # Every counted message has the key `type`, so that key's count is the total.
    totals = field_stats.filter("field = 'type'").selectExpr(
        "message_type", "num_present AS total"
    )
    return field_stats.join(totals, "message_type").selectExpr(
        "message_type",
        "field",
        "num_present",
        "num_null",
        "total - num_present AS num_absent",
        "first_seen",
        "last_seen",
    )
