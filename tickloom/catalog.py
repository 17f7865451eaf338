"""Registries of capture queries and live views, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.ingest import queries as ingest
from tickloom.learning import queries as learning
from tickloom.market import queries as market
from tickloom.monitoring import queries as monitoring
from tickloom.plans import queries as plans
from tickloom.quality import queries as quality
from tickloom.repair import queries as repair
from tickloom.streaming import (
    activity,
    books,
    dashboard,
    gaps,
    matches,
    models,
    rate,
    ticks,
    vwap,
)
from tickloom.streaming import queries as streaming
from tickloom.streaming.runner import LiveView

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (
        ingest,
        plans,
        monitoring,
        quality,
        repair,
        streaming,
        market,
        learning,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

LIVE_VIEWS: dict[str, type[LiveView]] = {
    "staging": models.StagingView,
    "minute_rollup": models.MinuteRollupView,
    "vwap_chain": models.VwapChainView,
    "feed_vwap": models.FeedVwapView,
    "ingest_rate": rate.IngestRateView,
    "charts": dashboard.ChartsView,
    "distinct_ticks": ticks.DistinctTicksView,
    "latest_ticks": ticks.LatestTickView,
    "sliding_vwap": vwap.SlidingVwapView,
    "vwap_dashboard": vwap.VwapDashboardView,
    "closed_vwap": vwap.ClosedVwapView,
    "trading_bursts": activity.TradingBurstsView,
    "product_alerts": activity.ProductAlertsView,
    "open_gaps": gaps.OpenGapsView,
    "match_pairs": matches.MatchPairsView,
    "order_books": books.OrderBookView,
}
