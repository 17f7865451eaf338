"""Bars of approximately equal volume, with boundaries computed in exact arithmetic.

Sizes are represented as integer multiples of 1e-8. No decimal type can hold every finite size at
that scale, so quantities are split into 20-digit *limbs*; one limb is enough for sizes below 1e12.
Limbs are summed independently, and carries only need to be resolved in comparisons.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from tickloom.functions.clock import MINUTE, SECOND, bucket, day_of
from tickloom.functions.trades import IS_TRADE, TRADE_ORDER
from tickloom.operators.joins import join_summary
from tickloom.operators.running import Axis, RunningAggregate, id_block, running_totals
from tickloom.storage.scratch import materialize

_DECIMALS, _LIMB_DIGITS = 8, 20
_SCALED_SIZE = f"last_size * 1e{_DECIMALS}"
# String formatting is slow, so use it only for sizes that doubles could round incorrectly.
_IS_SAFE_TO_ROUND = (
    f"{_SCALED_SIZE} < 1e14 AND abs({_SCALED_SIZE} - rint({_SCALED_SIZE})) < 0.4"
)
_SIZE_DIGITS = f"replace(format_string('%.{_DECIMALS}f', last_size), '.')"
# Once a partial difference exceeds this magnitude, the lower limbs cannot change its sign.
_DECISIVE = 10**17


@dataclass(frozen=True)
class _LimbArithmetic:
    """SQL builder for quantities in columns ``<name>0`` and up, least significant limb first."""

    limbs: int
    bars: int

    def each(self, template: str) -> list[str]:
        """Expand ``template`` once per limb, replacing ``#`` with the limb index."""
        return [template.replace("#", str(limb)) for limb in range(self.limbs)]

    def units(self) -> list[str]:
        """Return SQL that splits a trade's size, rounded half up, into ``units`` limbs."""
        padded_digits = f"lpad({_SIZE_DIGITS}, {self.limbs * _LIMB_DIGITS}, '0')"
        limb_type = f"decimal({_LIMB_DIGITS + 8}, 0)"
        return [f"""if(
                {_IS_SAFE_TO_ROUND},
                cast({0 if limb else f"bigint(rint({_SCALED_SIZE}))"} AS {limb_type}),
                cast(substring({padded_digits}, {-(limb + 1) * _LIMB_DIGITS}, {_LIMB_DIGITS}) AS {limb_type})
            ) AS units{limb}""" for limb in range(self.limbs)]

    def size(self, quantity: str, exponent: int = -_DECIMALS) -> str:
        """Return SQL that converts a quantity to a double, in trade size units by default."""
        limbs = enumerate(self.each(f"double({quantity})"))
        terms = (
            f"{limb} / 1e{-exponent - index * _LIMB_DIGITS}" for index, limb in limbs
        )
        return f"({' + '.join(terms)})"

    def reaches(self, prior_volume: str, bar: str) -> str:
        """Return SQL that checks if a trade preceded by ``prior_volume`` is in ``bar`` or later."""
        *lower_limbs, diff = self.each(
            f"({self.bars} * ({prior_volume}) - ({bar}) * total#)"
        )
        for limb in reversed(lower_limbs):
            clamped = f"least(greatest({diff}, -{_DECISIVE}), {_DECISIVE})"
            diff = f"{clamped} * {10**_LIMB_DIGITS} + {limb}"
        return f"{diff} >= 0"

    def bar(self, prior_volume: str) -> str:
        """Return SQL for the bar index of a trade preceded by ``prior_volume``.

        The nearest boundary is found in floating point, then an exact limb comparison determines
        which side of it the trade falls on.
        """
        volume_fraction = f"{self.size(prior_volume, -40)} / {self.size('total#', -40)}"
        nearest_boundary = f"int(rint({self.bars} * {volume_fraction}))"
        return f"({nearest_boundary} - if({self.reaches(prior_volume, nearest_boundary)}, 0, 1))"


def build_volume_bars(ticker: DataFrame, bars: int = 50) -> DataFrame:
    """Group each product's daily trades into ``bars`` bars of approximately equal volume.

    Each trade is assigned to a single bar based on the day's cumulative volume before it. Most
    minutes fall within one bar and are assigned from their aggregates. Trades only need sorting in
    minutes that contain a bar boundary, of which there are fewer than ``bars`` per day.
    """
    trades = (
        ticker.filter(IS_TRADE)
        .select(
            "product_id",
            *TRADE_ORDER,
            "last_size",
            bucket("time", MINUTE).alias("minute"),
        )
        .filter(col("last_size") >= 0.5 / 10**_DECIMALS)
    )
    minute_stats = _aggregate_minutes(trades, limb_sql := _LimbArithmetic(1, bars))
    max_digits = (
        len(f"{minute_stats.agg(F.max('largest')).first()[0] or 0:.0f}") + _DECIMALS
    )
    if max_digits > _LIMB_DIGITS:
        minute_stats = _aggregate_minutes(
            trades, limb_sql := _LimbArithmetic(max_digits // _LIMB_DIGITS + 1, bars)
        )

    join_keys = ["product_id", "minute"]
    boundary_minutes = minute_stats.filter("is_cut").select(
        *join_keys, *limb_sql.each("opening#"), *limb_sql.each("total#")
    )
    partial_bars = _assign_trades_to_bars(
        materialize(join_summary(trades, boundary_minutes, join_keys)), limb_sql
    )
    return (
        partial_bars.unionByName(
            minute_stats.filter("NOT is_cut").select(*partial_bars.columns)
        )
        .groupBy("product_id", day_of("minute").alias("day"), "bar")
        .agg(
            expr("min(first_time) AS first_time"),
            expr("max(last_time) AS last_time"),
            expr("sum(num_trades) AS num_trades"),
            expr(f"{limb_sql.size('sum(units#)')} AS volume"),
            expr(f"sum(turnover) / {limb_sql.size('sum(units#)')} AS vwap"),
        )
    )


def _aggregate_minutes(trades: DataFrame, limb_sql: _LimbArithmetic) -> DataFrame:
    """Aggregate trades per product and minute, and find each minute's first ``bar``.

    ``opening`` is the day's cumulative volume before the minute, and ``total`` is the daily volume.
    """
    minute_sums = (
        trades.selectExpr("*", *limb_sql.units())
        .groupBy("product_id", "minute")
        .agg(
            expr("min(time) AS first_time"),
            expr("max(time) AS last_time"),
            expr("count(*) AS num_trades"),
            expr("max(last_size) AS largest"),
            expr(f"sum({limb_sql.size('units#')} * price) AS turnover"),
            *map(expr, limb_sql.each("sum(units#) AS units#")),
        )
    )
    day_partition = "PARTITION BY product_id, date(minute)"
    with_bar = minute_sums.selectExpr(
        "*",
        *limb_sql.each(
            f"sum(units#) OVER ({day_partition} ORDER BY minute) - units# AS opening#"
        ),
        *limb_sql.each(f"sum(units#) OVER ({day_partition}) AS total#"),
    ).selectExpr("*", f"{limb_sql.bar('opening#')} AS bar")
    crosses_boundary = f"bar + 1 < {limb_sql.bars} AND {limb_sql.reaches('opening# + units#', 'bar + 1')}"
    return materialize(
        with_bar.selectExpr("*", f"num_trades > 1 AND {crosses_boundary} AS is_cut")
    )


def _assign_trades_to_bars(trades: DataFrame, limb_sql: _LimbArithmetic) -> DataFrame:
    """Assign trades to bars using their minute's ``opening`` volume and the daily ``total``.

    Identical trades are collapsed into one row with a count, which is split across bars by binary
    search.
    """
    # Split skewed seconds by time and then by sequence, since all trades may share one timestamp.
    sub_buckets = (
        bucket("time", timedelta(milliseconds=1)),
        struct("time", id_block("sequence")),
    )
    unit_cols = limb_sql.each("units#")
    passthrough_cols = [
        *unit_cols,
        *limb_sql.each("opening#"),
        *limb_sql.each("total#"),
    ]
    with_prior_volume = running_totals(
        trades.selectExpr("*", *limb_sql.units()),
        keys=["product_id", "minute"],
        axis=Axis("time", bucket("time", SECOND), sub_buckets),
        totals={
            f"before_{limb}": RunningAggregate("sum", limb, "before")
            for limb in unit_cols
        },
        at_point=[
            count("*").alias("copies"),
            *(F.max(name).alias(name) for name in passthrough_cols),
        ],
        split_by=["sequence", "price", "last_size"],
    ).selectExpr("*", *limb_sql.each("opening# + coalesce(before_units#, 0) AS start#"))

    def count_copies_before(bar: str) -> str:
        candidate = "taken + shiftleft(1L, bit)"
        exceeds_limit = f"{candidate} > copies OR {limb_sql.reaches(f'start# + ({candidate} - 1) * units#', bar)}"
        return f"aggregate(sequence(61, 0), 0L, (taken, bit) -> if({exceeds_limit}, taken, {candidate}))"

    last_bar = (
        f"if(copies = 1, first_bar, {limb_sql.bar('start# + (copies - 1) * units#')})"
    )
    trades_in_bar = f"if(first_bar = last_bar, copies, {count_copies_before('bar + 1')} - {count_copies_before('bar')})"
    return (
        with_prior_volume.selectExpr("*", f"{limb_sql.bar('start#')} AS first_bar")
        .selectExpr("*", f"{last_bar} AS last_bar")
        .selectExpr("*", "explode(sequence(first_bar, last_bar)) AS bar")
        .selectExpr("*", f"{trades_in_bar} AS num_trades")
        .filter("num_trades > 0")
        .selectExpr(
            "product_id",
            "minute",
            "bar",
            "time AS first_time",
            "time AS last_time",
            "num_trades",
            f"num_trades * {limb_sql.size('units#')} * price AS turnover",
            *limb_sql.each("num_trades * units# AS units#"),
        )
    )
