"""Generate a small capture of edge-case data. All rows and malformed payloads are synthetic.

Values are drawn from short lists so that ties, duplicate keys and boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta

from tickloom.functions.clock import HOUR, MINUTE
from tickloom.schemas import TICK_SCHEMA

START = datetime(2024, 2, 27, 22)

# Base prices of listed products. FFF converts to ZUD in three hops; YYY has no path to ZUD.
BASE_PRICES = {
    "AAA-ZUD": 100.0,
    "BBB-ZUD": 4.0,
    "AAA-BBB": 25.0,
    "CCC-BBB": 0.5,
    "CCC-FFF": 8.0,
    "XXX-YYY": 2.0,
}
UNLISTED_PRODUCT_IDS = ["aaa-zud", "AAA-ZUD\n", " AAA-ZUD", "", "ÄÄÄ-ZUD", "NEW-ZUD"]

# Runs of consecutive hours that span midnight and include hours exactly one day apart.
_HOURS = [0, 1, 2, 3, 4, 5, 24, 25, 26, 27, 49, 50, 51]
_MINUTES = [0, 1, 2, 4, 5, 6, 10, 55, 59]
_SECONDS = [0, 0, 0.000001, 12.5, 30, 59.999999]
_DELAYS = [0, 0.05, 0.05, 0.2, 1.5, -2, 60, 300, 900, 90_000]
_TYPES = ["ticker"] * 5 + ["match", "l2update"] * 3 + ["heartbeat", "snapshot", "open"]

_MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "not json",
    '{"type": "ticker", "price": "1',
    '{"type": "ticker"} trailing',
    '[{"type": "ticker"}]',
    "17",
    "null",
    '{"type": 5, "product_id": "AAA-ZUD"}',
    '{"Type": "ticker"}',
    '{"type": "ticker", "price": "NaN", "trade_id": -1, "product_id": "AAA-ZUD"}',
    '{"type": "ticker", "time": "2024-02-30T00:00:00Z", "last_size": [1]}',
    '{"type": "ticker", "sequence": 9223372036854775808}',
    '{"type": "error",\n "message": "line\\nbreak", "nested": {"type": "ticker"}}',
]


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(
        hours=rng.choice(_HOURS),
        minutes=rng.choice(_MINUTES),
        seconds=rng.choice(_SECONDS),
    )


def _random_tick(rng: random.Random) -> dict:
    product_id = rng.choice(
        ["AAA-ZUD"] * 12 + [*BASE_PRICES] * 3 + UNLISTED_PRODUCT_IDS
    )
    base_price = BASE_PRICES.get(product_id, 1.0)
    mid = base_price * rng.choice([0.97, 0.99, 0.995, 1, 1, 1.002, 1.01, 1.02])
    half_spread = base_price * rng.choice([0.001, 0.001, 0.002, 0.01, 0, -0.001])
    side = rng.choice(["buy", "sell"] * 8 + ["BUY", "sell ", ""])
    price = mid + (half_spread if side == "buy" else -half_spread)
    event_time = _random_timestamp(rng)
    fields = {
        "sequence": rng.randrange(600) * rng.choice([1, 1, 1, 2**22]),
        "trade_id": 2**20 - 150 + rng.randrange(300),
        "price": price * rng.choice([1] * 40 + [0, -1, 1.5, 10]),
        "last_size": rng.choice(
            [0.25, 0.5, 1.0, 1.0, 3.0, 0.12345678, 40.0, 1e-9, 0.0, -0.3]
        ),
        "time": event_time,
        "product_id": product_id,
        "side": side,
        "open_24h": base_price,
        "volume_24h": rng.choice([0.0, 50.0, 900.0, 2000.0]),
        "low_24h": base_price * 0.98,
        "high_24h": base_price * 1.05,
        "volume_30d": 1000.0,
        "best_bid": rng.choice([mid - half_spread] * 15 + [0.0]),
        "best_bid_size": 2.0,
        "best_ask": mid + half_spread,
        "best_ask_size": rng.choice([1.0, 3.0]),
    }
    row = {
        name: None if rng.random() < 0.03 else value for name, value in fields.items()
    }
    return row | {"received_at": event_time + timedelta(seconds=rng.choice(_DELAYS))}


def ticks(count: int, seed: int) -> list[dict]:
    """Generate raw ticks plus duplicates that are exact, arrive late or differ in price."""
    rng = random.Random(seed)
    rows = [_random_tick(rng) for _ in range(count)]
    for row in rng.sample(rows, count // 5):
        late_arrival = {"received_at": row["received_at"] + timedelta(hours=30)}
        rows += [row | rng.choice([{}, late_arrival, {"price": 7.0}])] * rng.choice(
            [1, 1, 4]
        )
    rng.shuffle(rows)
    return rows


def _random_ticker_message(rng: random.Random) -> dict:
    row = _random_tick(rng)
    body = {name: row[name] for name in TICK_SCHEMA.names if rng.random() < 0.97}
    quoted_floats = {
        name: repr(value) for name, value in body.items() if isinstance(value, float)
    }
    utc_offset = rng.choice(["Z", "Z", "+02:00", "-05:30"])
    time_field = {"time": row["time"] and row["time"].isoformat() + utc_offset}
    return body | (quoted_floats if rng.random() < 0.8 else {}) | time_field


def _random_book_entry(rng: random.Random) -> list:
    price = rng.choice(["1", "1.0", "1.5", "2", "2.50", "3e0", "-1", "abc"])
    return [price, rng.choice(["1", "2.5", "7", "0", "0.00", "-3", "NaN"])]


def _random_payload(rng: random.Random) -> str | None:
    message_type = rng.choice(_TYPES)
    if rng.random() < 0.08:
        return rng.choice(_MALFORMED_PAYLOADS)
    trade_id = 2**20 + 140 + rng.randrange(20)
    body = _random_ticker_message(rng) if message_type == "ticker" else {}
    if message_type == "snapshot":
        body |= {
            name: [_random_book_entry(rng) for _ in range(4)]
            for name in ("bids", "asks")
        }
    elif message_type == "l2update":
        sides = rng.choices(["buy", "sell", "hold"], [5, 5, 1], k=3)
        body["changes"] = [[side, *_random_book_entry(rng)] for side in sides]
    else:
        name = "last_trade_id" if message_type == "heartbeat" else "trade_id"
        body[name] = rng.choice([trade_id] * 8 + [str(trade_id), None])
    product_id = rng.choice(["AAA-ZUD"] * 8 + ["BBB-ZUD", "aaa-zud", None])
    return json.dumps(body | {"type": message_type, "product_id": product_id})


def feed_messages(count: int, seed: int) -> list[dict]:
    """Generate messages from interleaved connections, most starting with a subscription ack."""
    rng = random.Random(seed)
    seen_connections = set()
    rows = []
    for i in range(count):
        connection_id = rng.choice([0] * 20 + list(range(40)))
        is_ack = connection_id not in seen_connections and connection_id % 5 != 1
        seen_connections.add(connection_id)
        received_at = START + timedelta(
            minutes=118, seconds=rng.choice([0, 30, 60, 90, 120, 180, 181])
        )
        rows.append(
            {
                "message_id": 2**20 - 300 + i,
                "listener_id": connection_id % 4,
                "connection_id": connection_id,
                "received_at": received_at,
                "payload": (
                    '{"type": "subscriptions"}' if is_ack else _random_payload(rng)
                ),
            }
        )
    rng.shuffle(rows)
    return rows


def minute_increments(count: int, seed: int) -> list[dict]:
    """Generate partial aggregates, including duplicates, all-zero rows and negative corrections."""
    rng = random.Random(seed)
    return [
        {
            "minute": START
            + rng.choice([-30, 0, 2]) * HOUR
            + rng.choice(_MINUTES) * MINUTE,
            "product_id": rng.choice(
                ["AAA-ZUD", "AAA-ZUD", "BBB-ZUD", "aaa-zud", "", None]
            ),
            "total_volume": (volume := rng.choice([0.0, 0.5, 2.0, -1.0])),
            "total_volume_price": volume * 99.5,
            "num_trades": rng.choice([0, 1, 2, -2]),
        }
        for _ in range(count)
    ]


def products() -> list[dict]:
    """Return product rows, including one product with no trades."""
    statuses = {"CCC-BBB": "delisted", "XXX-YYY": None}
    return [
        {
            "product_id": product_id,
            "base_currency": product_id[:3],
            "quote_currency": product_id[4:],
            "status": statuses.get(product_id, "online"),
        }
        for product_id in [*BASE_PRICES, "QQQ-ZUD"]
    ]


def make_listeners() -> list[dict]:
    """Return valid and invalid subscription configs. Listener 3 has messages but no config."""
    rows = [
        (
            0,
            "wss://feed.example",
            ["AAA-ZUD", "BBB-ZUD"],
            ["ticker", "level2", "matches"],
        ),
        (
            1,
            "ws://feed.example",
            ["AAA-ZUD", "AAA-ZUD", "aaa-zud"],
            ["full", "full", "heartbeat"],
        ),
        (2, "WSS://feed.example", [None, None, "AAA-ZUD"], [None, "ticker", "Ticker"]),
        (4, None, None, None),
        (5, " wss://feed.example", [], []),
        (6, "wss://", ["AAA-ZUD\n"], ["ticker "]),
    ]
    return [
        dict(zip(("listener_id", "wss_url", "product_ids", "channels"), row))
        for row in rows
    ]


def tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return the rows of every capture table, keyed by table name."""
    return {
        "ticker": ticks(1200, seed),
        "ticker_backfill": ticks(200, seed + 1),
        "feed_messages": feed_messages(700, seed),
        "minute_increments": minute_increments(200, seed),
        "products": products(),
        "listeners": make_listeners(),
    }
