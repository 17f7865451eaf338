"""Predicates for valid trades and quotes, and metrics shared by all rollups."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SIDES = ("buy", "sell")
HOME_CURRENCY = "ZUD"

# SQL predicates on the raw table. All of them are pushed down to the Parquet scan.
HAS_PRODUCT_AND_TIME = "product_id IS NOT NULL AND time IS NOT NULL"
HAS_POSITIVE_PRICE_AND_SIZE = "price > 0 AND last_size > 0"
HAS_VALID_BID_ASK = "best_bid > 0 AND best_bid <= best_ask"
IS_TRADE = f"{HAS_PRODUCT_AND_TIME} AND {HAS_POSITIVE_PRICE_AND_SIZE}"
IS_QUOTE = f"{HAS_PRODUCT_AND_TIME} AND {HAS_VALID_BID_ASK}"
HAS_TRADE_KEY = "product_id IS NOT NULL AND trade_id IS NOT NULL"

# Sort key for trades within a product. A null sequence sorts first.
TRADE_ORDER = ("time", "sequence", "price")

# A product id is uppercase BASE-QUOTE. Unlike `$`, the lookahead rejects a trailing newline.
PRODUCT_ID_PATTERN = r"^[A-Z]+-[A-Z]+(?![\s\S])"


def trade_count() -> Column:
    """Return an aggregate that counts rows with a positive size."""
    return expr("count_if(last_size > 0)")


def trade_sums() -> list[Column]:
    """Return aggregates for volume, turnover and trade count, each defaulting to 0."""
    return [
        expr("coalesce(sum(last_size), 0) AS total_volume"),
        expr("coalesce(sum(last_size * price), 0) AS total_volume_price"),
        trade_count().alias("num_trades"),
    ]


def vwap(
    turnover_col: str = "total_volume_price", volume_col: str = "total_volume"
) -> Column:
    """Compute the volume-weighted average price from two totals, or 0 if volume is not positive."""
    return expr(f"if({volume_col} > 0, {turnover_col} / {volume_col}, 0D)")


def mid_price() -> Column:
    """Return the midpoint of the best bid and best ask."""
    return expr("(best_bid + best_ask) / 2")
