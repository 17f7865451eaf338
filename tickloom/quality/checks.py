"""Generic data quality tests that check multiple columns in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tickloom.operators.joins import join_summary
from tickloom.schemas import TICK_SCHEMA

# Not-null and uniqueness constraints tested on the raw table.
REQUIRED_COLUMNS = tuple(
    name for name in TICK_SCHEMA.names if name not in ("product_id", "side")
)
UNIQUE_COLUMNS = ("sequence", "trade_id")

_ID_KEY = ("column_name", "id_value")


def null_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Test for nulls, returning ``num_rows``, ``num_nulls`` and ``passed`` per column and group."""
    non_null_counts = [expr(f"count({name}) AS {name}") for name in columns]
    return (
        df.groupBy(*by)
        .agg(count("*").alias("num_rows"), *non_null_counts)
        .unpivot([*by, "num_rows"], list(columns), "column_name", "filled")
        .selectExpr(
            *by,
            "column_name",
            "num_rows",
            "num_rows - filled AS num_nulls",
            "num_rows = filled AS passed",
        )
    )


def column_failures(
    df: DataFrame,
    required: Sequence[str],
    accepted: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Run the not-null and accepted-values tests in a single aggregation.

    Returns ``test, column_name, failures``, where ``failures`` counts the nulls in a ``required``
    column or the distinct values that are not in a column's ``accepted`` list.
    """
    counts = {("not_null", name): count("*") - count(name) for name in required}
    for name, values in (accepted or {}).items():
        invalid_value = when(~col(name).isin(*values), col(name))
        counts["accepted_values", name] = count_distinct(invalid_value)
    tests = [
        struct(
            lit(test).alias("test"), lit(name).alias("column_name"), n.alias("failures")
        )
        for (test, name), n in counts.items()
    ]
    return df.agg(array(*tests).alias("tests")).select(inline("tests"))


def _unpivot_ids(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    return df.unpivot(list(keep_cols), list(columns), *_ID_KEY).filter(
        "id_value IS NOT NULL"
    )


def duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Test for uniqueness, returning the duplicated non-null values in each column."""
    counts_df = (
        _unpivot_ids(df, columns).groupBy(*_ID_KEY).agg(count("*").alias("num_rows"))
    )
    return counts_df.filter("num_rows > 1")


def duplicate_ids(
    ticker_df: DataFrame, columns: Sequence[str] = UNIQUE_COLUMNS
) -> DataFrame:
    """Return :func:`duplicate_values` with each value's distinct product count, ``num_products``.

    The count distinguishes a redelivered trade from two products that share an id. Products are
    looked up only for duplicated values, so the large shuffle contains only ids.
    """
    duplicates_df = duplicate_values(ticker_df, columns)
    matches_df = join_summary(
        _unpivot_ids(ticker_df, columns, ["product_id"]), duplicates_df, _ID_KEY
    )
    return matches_df.groupBy(*duplicates_df.columns).agg(
        count_distinct("product_id").alias("num_products")
    )


def unaccepted_values(
    df: DataFrame,
    column: str,
    accepted: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return each non-null value not in ``accepted``, with its row count and ``extra_aggs``."""
    invalid_df = df.filter(~col(column).isin(*accepted))
    return invalid_df.groupBy(column).agg(count("*").alias("num_rows"), *extra_aggs)


def failures_by_column(violations_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count violations per ``column_name``, reporting 0 for columns that have none."""
    counts_df = violations_df.selectExpr(
        *(f"count_if(column_name = '{c}') AS {c}" for c in columns)
    )
    return counts_df.unpivot([], list(columns), "column_name", "failures")
