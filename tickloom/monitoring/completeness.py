"""Completeness checks: trade id gaps, sequence number ordering and heartbeat lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tickloom.functions import wire
from tickloom.functions.trades import HAS_TRADE_KEY
from tickloom.ingest.decode import filter_product_messages
from tickloom.operators.joins import join_summary
from tickloom.operators.running import (
    RunningAggregate,
    id_axis,
    time_axis,
    id_block,
    running_totals,
)
from tickloom.operators.runs import id_runs
from tickloom.schemas import TRADE_KEY
from tickloom.storage.scratch import materialize


def id_gaps(ticker: DataFrame) -> DataFrame:
    """Find gaps in each product's trade ids as ``first_missing`` to ``last_missing`` ranges."""
    runs = materialize(
        id_runs(ticker.filter(HAS_TRADE_KEY), ["product_id"], "trade_id")
    )
    running_aggs = {"below": RunningAggregate("max", "last_id", "before")}
    return (
        running_totals(runs, ["product_id"], id_axis("first_id"), running_aggs)
        .filter("below + 1 < first_id")
        .selectExpr(
            "product_id", "below + 1 AS first_missing", "first_id - 1 AS last_missing"
        )
    )


def missing_trade_ids(ticker: DataFrame) -> DataFrame:
    """Return :func:`id_gaps` with each gap's size and the timestamps of the adjacent trades."""
    gaps = id_gaps(ticker)
    adjacent_ids = gaps.selectExpr(
        "*", "explode(array(first_missing - 1, last_missing + 1)) AS trade_id"
    )
    return (
        join_summary(
            ticker.filter(HAS_TRADE_KEY).select(*TRADE_KEY, "time"),
            adjacent_ids,
            TRADE_KEY,
        )
        .groupBy(*gaps.columns)
        .agg(
            expr("try_subtract(last_missing + 1, first_missing) AS num_missing"),
            expr("max(time) FILTER (WHERE trade_id < first_missing) AS time_before"),
            expr("min(time) FILTER (WHERE trade_id > last_missing) AS time_after"),
        )
    )


def sequence_audit(ticker: DataFrame) -> DataFrame:
    """Report duplicate sequence numbers, the largest step and out-of-order rows per product.

    A row is out of order if a higher sequence number was received strictly before it.
    """
    arrivals = ticker.select("product_id", "sequence", "received_at").dropna()
    return (
        _sequence_step_stats(arrivals)
        .join(_count_out_of_order(arrivals), "product_id", "left")
        .fillna({"num_out_of_order": 0})
    )


def _sequence_step_stats(arrivals: DataFrame) -> DataFrame:
    """Compute the row count, duplicate count and largest sequence step per product.

    Steps are computed within blocks of sequence numbers first, then between consecutive blocks.
    """
    sorted_sequences = "sort_array(collect_set(sequence))"
    steps_within_block = (
        "transform(numbers, (number, place) -> number - get(numbers, place - 1))"
    )
    block_stats = materialize(
        arrivals.groupBy(id_block("sequence").alias("block"), "product_id")
        .agg(count("*").alias("num_rows"), expr(sorted_sequences).alias("numbers"))
        .selectExpr(
            "product_id",
            "block",
            "num_rows",
            "num_rows - size(numbers) AS num_repeats",
            "array_min(numbers) AS low",
            "array_max(numbers) AS high",
            f"array_max({steps_within_block}) AS step",
        )
    )
    running_aggs = {"below": RunningAggregate("max", "high", "before")}
    block_aggs = [
        F.max(name).alias(name) for name in ("num_rows", "num_repeats", "low", "step")
    ]
    return (
        running_totals(
            block_stats, ["product_id"], id_axis("block"), running_aggs, block_aggs
        )
        .groupBy("product_id")
        .agg(
            expr("sum(num_rows) AS num_rows"),
            expr("sum(num_repeats) AS num_repeats"),
            expr("max(greatest(step, try_subtract(low, below))) AS max_step"),
        )
    )


def _count_out_of_order(arrivals: DataFrame) -> DataFrame:
    """Count out-of-order rows per product.

    A bulk load can give any number of rows the same arrival time, so only distinct timestamps are
    sorted. Rows are rescanned only if a timestamp has both in-order and out-of-order rows.
    """
    arrival_keys = ["product_id", "received_at"]
    arrival_aggs = {
        "lowest": F.min("sequence"),
        "greatest": F.max("sequence"),
        "num_rows": count("*"),
    }
    arrival_stats = running_totals(
        materialize(
            arrivals.groupBy(*arrival_keys).agg(
                *(arrival_aggs[name].alias(name) for name in arrival_aggs)
            )
        ),
        keys=["product_id"],
        axis=time_axis("received_at"),
        totals={"highest": RunningAggregate("max", "greatest", "before")},
        at_point=[F.max(name).alias(name) for name in arrival_aggs],
    )
    out_of_order_groups = materialize(arrival_stats.filter("lowest < highest"))
    counts = out_of_order_groups.filter("greatest < highest").select(
        "product_id", "num_rows"
    )
    mixed_groups = out_of_order_groups.filter("greatest >= highest").select(
        *arrival_keys, "highest"
    )
    if not mixed_groups.isEmpty():
        out_of_order_rows = join_summary(arrivals, mixed_groups, arrival_keys).filter(
            "sequence < highest"
        )
        counts = counts.union(out_of_order_rows.selectExpr("product_id", "1L"))
    return counts.groupBy("product_id").agg(F.sum("num_rows").alias("num_out_of_order"))


def heartbeat_lag(messages: DataFrame) -> DataFrame:
    """Compute how many trades a connection's ticks lag behind the exchange at each heartbeat."""
    keys = ["connection_id", "product_id"]
    trade_id_expr = "if(message_type = 'heartbeat', body.last_trade_id, body.trade_id)"
    trade_ids = materialize(
        filter_product_messages(
            messages, ["heartbeat", "ticker"], trade_id="string", last_trade_id="string"
        ).selectExpr(
            *keys,
            "message_id",
            "message_type = 'heartbeat' AS is_heartbeat",
            f"{wire.as_id(trade_id_expr)} AS id",
        )
    )
    progress = running_totals(
        trade_ids.filter("id IS NOT NULL"),
        keys,
        id_axis("message_id"),
        totals={
            "seen_trade_id": RunningAggregate(
                "max", expr("if(is_heartbeat, NULL, id)"), "before"
            )
        },
        at_point=[expr("max(id) FILTER (WHERE is_heartbeat) AS last_trade_id")],
    )
    return progress.filter("last_trade_id IS NOT NULL").selectExpr(
        "message_id",
        *keys,
        "last_trade_id",
        "seen_trade_id",
        "if(last_trade_id < seen_trade_id, 0, last_trade_id - seen_trade_id) AS trades_behind",
    )
