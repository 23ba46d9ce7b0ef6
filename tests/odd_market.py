"""Generate a small synthetic market dataset of edge cases. All corrupted values are intentional.

The dataset covers skew and boundary cases that are rare in the sample data: most fills fall within a
30-minute window around midnight, half belong to one symbol, many share a timestamp or land exactly on
a time window boundary, and one fill is duplicated hundreds of times.
"""

import json
import math
import random
from pathlib import Path

from tests.support import at, iso_timestamp, write_tables

ASSETS = {"BTC": 60_000.0, "ETH": 3_000.0, "ÖRE": 0.004, "A#B": 1.0, "FLAT": 2.0}
SYMBOL_FORMATS = {
    "Binance": "{}USDT",
    "bybit": "{}USDT",
    "okx": "{}-USDT-SWAP",
    "kraken": "{}-USD",
    "coinbase": "{}-USD",
}

EDGE_CASE_VALUES = {
    "exchange": [None, "KRAKEN", ""],
    "symbol": [None, "", "btc-usd", " BTC-USD", "UNLISTED", 'a"b\\c\n}'],
    "side": [None, " sell ", "Buy", "UNKNOWN"],
    "price": [None, 0.0, -1.0, math.nan, math.inf, 1e-05, 9e6],
    "quantity": [None, 0.0, -2.0, math.nan, -math.inf],
    "time_text": [
        None,
        "",
        "n/a",
        "2026-02-30T00:00:00Z",
        "2026-03-04T24:00:00",
        "2026-03-04 00:00:01",
    ]
    + [
        "2026-03-04T00:00:01.123456789Z",
        "2026-03-04T02:00:01+02:00",
        "17725824000000",
        "1969-12-31T23:59:59.5Z",
    ],
}
EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    "abc",
    "1_000",
    "1.5d",
    "0x1p3",
    " 1.5 ",
    "1e2",
    "INFINITY",
    "+.5",
]
EDGE_CASE_JSON_VALUES = [None, True, "abc", "", 7, " 1.5 ", "nan"]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "pong",
    "null",
    "[1, 2]",
    '"id"',
    "{}",
    '{"a": 1} {"a": 2}',
    "{'a': 1}",
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    fills = [_make_fill(rng) for _ in range(2400)]
    fills += [
        _make_fill(rng, spoil=0)
        | {"exchange": "kraken", "symbol": "BTC-USD", "price": 60_000.0}
    ] * 400
    rng.shuffle(fills)
    events = [_generate_event(rng, index, fill) for index, fill in enumerate(fills)]
    listings = [
        (exchange, template.format(asset), asset)
        for asset in ASSETS
        for exchange, template in SYMBOL_FORMATS.items()
    ]
    listings += [("KRAKEN", "BTC-USD", "BTC"), ("okx", "ETH-USDT-SWAP", "WETH")]
    subscriptions = [
        ("Binance", "forceOrder", None),
        ("Binance", "forceOrder", "BTCUSDT"),
        ("okx", "books", None),
    ]
    subscriptions += [
        ("kraken", "trade", "BTC/USD"),
        ("kraken", "trade", "BTC-USD"),
        ("coinbase", "trade", "ETH/USD"),
    ] * 2
    return write_tables(
        output_dir,
        market_trades=[_stored(rng, fill) for fill in fills],
        trade_events=events + rng.choices(events, k=100) + [events[0]] * 200,
        trade_feed=[
            _generate_feed_record(rng, index, fill)
            for index, fill in enumerate(fills[::3] + _make_fills(rng, 1500))
        ],
        price_predictions=[
            _generate_forecast(rng, index, fill)
            for index, fill in enumerate(rng.choices(fills, k=700))
        ],
        venue_messages=[_generate_venue_message(rng, index) for index in range(2000)],
        instruments=[
            {
                "instrument_id": index,
                "exchange": exchange,
                "symbol": symbol,
                "asset": asset,
                "quote_currency": "USD",
            }
            for index, (exchange, symbol, asset) in enumerate(listings)
        ],
        subscriptions=[
            {
                "subscription_id": index,
                "exchange": exchange,
                "channel": channel,
                "symbol": symbol,
            }
            for index, (exchange, channel, symbol) in enumerate(subscriptions)
        ],
    )


def _random_offset_seconds(rng: random.Random) -> float:
    max_offset = rng.choice([900, 900, 900, 100_000])
    step = rng.choice([0.001, 0.001, 1, 5, 30, 60])
    return round(rng.uniform(-max_offset, max_offset) / step) * step


def _make_fill(rng: random.Random, spoil: float = 0.008) -> dict:
    [asset] = rng.choices(list(ASSETS), weights=[12, 3, 2, 1, 1])
    [exchange] = rng.choices(list(SYMBOL_FORMATS), weights=[1, 1, 1, 3, 3])
    seconds = _random_offset_seconds(rng)
    millis = str(round(at(seconds).timestamp() * 1000))
    relative_change = (
        0 if asset == "FLAT" else 0.01 * math.sin(seconds / 100) + rng.gauss(0, 0.001)
    )
    price = float(f"{ASSETS[asset] * (1 + relative_change):.4g}")
    fill = {
        "exchange": exchange,
        "symbol": SYMBOL_FORMATS[exchange].format(asset),
        "side": rng.choice(["buy", "sell", "BUY", "SELL"]),
        "price": price,
        "quantity": float(f"{rng.lognormvariate(8, 1.5) / price:.3g}"),
        "time_text": rng.choice(
            [iso_timestamp(seconds)] * 4
            + [millis] * 3
            + [millis[:10], iso_timestamp(seconds)[:19]]
        ),
    }
    corrupted_fields = {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < spoil
    }
    return fill | corrupted_fields | {"seconds": seconds}


def _make_fills(rng: random.Random, count: int) -> list[dict]:
    return [_make_fill(rng) for _ in range(count)]


def _generate_event(rng: random.Random, index: int, fill: dict) -> dict:
    delay = rng.choice([0, 0, 0.25, rng.random(), 60, -1, rng.uniform(60, 9000)])
    return {"event_id": index - 100, **fill, "received_at": at(fill["seconds"] + delay)}


def _stored(rng: random.Random, fill: dict) -> dict:
    time_text = fill["time_text"]
    if len(time_text or "") == 13:
        time_text = f"{iso_timestamp(fill['seconds'])[:19]}.000"
    notional = round((fill["price"] or 0) * (fill["quantity"] or 0), 2)
    amounts = {
        "price": str(fill["price"]),
        "quantity": str(fill["quantity"]),
        "notional_value": str(notional),
    }
    amounts |= {
        name: rng.choice(EDGE_CASE_NUMERIC_STRINGS)
        for name in amounts
        if rng.random() < 0.01
    }
    partition_key = (
        f"{fill['symbol']}#{str(time_text)[:10]}"
        if rng.random() < 0.99
        else rng.choice(["", "#", "BTC-USD"])
    )
    ids = {
        "trade_id": f"{rng.choice('aZé😀ｚ')}{rng.getrandbits(64):x}",
        "trade_partition": partition_key,
    }
    return {**fill, **amounts, **ids, "time_text": time_text}


def _generate_forecast(rng: random.Random, index: int, fill: dict) -> dict:
    predicted_price = str((fill["price"] or 0) * rng.choice([0.999, 1, 1.001]))
    return {
        **fill,
        "symbol": fill["symbol"] or "",
        "predicted_at": at(index * 400.5).isoformat(),
        "current_price": str(fill["price"]),
        "predicted_price": (
            predicted_price
            if rng.random() < 0.95
            else rng.choice(EDGE_CASE_NUMERIC_STRINGS)
        ),
        "predicted_in_minutes": "5",
    }


def _corrupt_json(rng: random.Random, value: object) -> object:
    """Recursively drop a few random keys and replace a few values with values of the wrong type."""
    if rng.random() < 0.02:
        return rng.choice(EDGE_CASE_JSON_VALUES)
    if isinstance(value, dict):
        return {
            key: _corrupt_json(rng, child)
            for key, child in value.items()
            if rng.random() > 0.01
        }
    return (
        [_corrupt_json(rng, child) for child in value]
        if isinstance(value, list)
        else value
    )


def _document(rng: random.Random, value: dict) -> str | None:
    text = json.dumps(_corrupt_json(rng, value), ensure_ascii=rng.random() < 0.5)
    edge_cases = [
        *EDGE_CASE_PAYLOADS,
        text[: rng.randrange(len(text))],
        f"{text}x",
        f"[{text}]",
        f" {text}\n",
    ]
    return text if rng.random() < 0.95 else rng.choice(edge_cases)


def _generate_feed_record(rng: random.Random, index: int, fill: dict) -> dict:
    event = {
        name: fill[name] for name in ("exchange", "symbol", "side", "price", "quantity")
    }
    id_variants = [
        {"id": rng.randrange(20)},
        {"id": str(rng.randrange(20))},
        {"id": rng.choice([1.5, [1], " 7"]), "ID": 1},
    ]
    payload = _document(
        rng,
        {**event, "timestamp": fill["time_text"], **rng.choice([{}] * 9 + id_variants)},
    )
    return {
        "feed_offset": index // 3 * 7,
        "feed_partition": index % 3,
        "produced_at": at(round(fill["seconds"] / 4, 3)),
        "record_key": fill["symbol"] and fill["symbol"].encode(),
        "record_value": payload
        and payload.encode("utf-8" if rng.random() < 0.98 else "latin-1"),
    }


def _generate_venue_message(rng: random.Random, msg_id: int) -> dict:
    def make_entries(*keys: str) -> list[dict]:
        """Generate fills using `keys` as the field names for symbol, side, price, quantity and time."""
        rows = [
            (
                fill["symbol"],
                fill["side"],
                str(fill["price"]),
                fill["quantity"],
                fill["time_text"],
            )
            for fill in _make_fills(rng, rng.randint(1, 4))
        ]
        return [dict(zip(keys, row)) for row in rows]

    details = [
        make_entries("ignored", "side", "bkPx", "sz", "ts")
        for _ in range(rng.randrange(3))
    ]
    trade_batches = [
        make_entries("product_id", "side", "price", "size", "time")
        for _ in range(rng.randrange(3))
    ]
    messages_by_venue = {
        "binance": {"data": {"o": make_entries("s", "S", "p", "q", "T")[0]}},
        "bybit": {
            "topic": "liquidation.X",
            "data": make_entries("symbol", "side", "price", "size", "updatedTime")[0],
        },
        "okx": {
            "arg": {"channel": "liquidation-orders"},
            "data": [{"instId": "X", "details": d} for d in details],
        },
        "kraken": {
            "channel": "trade",
            "data": make_entries("symbol", "side", "price", "qty", "timestamp"),
        },
        "coinbase": {
            "channel": "market_trades",
            "events": [{"trades": batch} for batch in trade_batches],
        },
    }
    venue = rng.choice(list(messages_by_venue))
    payload = _document(
        rng,
        messages_by_venue[venue]
        | rng.choice([{}] * 30 + [{"event": None}, {"method": "subscribe"}]),
    )
    if rng.random() < 0.03:
        venue = rng.choice([*messages_by_venue, "Kraken"])
    return {
        "msg_id": msg_id,
        "venue": venue,
        "received_at": at(_random_offset_seconds(rng) * 8),
        "payload": payload,
    }
