"""Test venue message parsing and feed record decoding. All messages are synthetic; any corruption is intentional."""

import json
import math

import pytest

from marketfeed import schemas
from marketfeed.plans.ingestion.messages import (
    extract_trade_events,
    get_parse_outcomes,
    parse_messages,
)
from marketfeed.plans.ingestion.records import decode_records
from tests.support import assert_tables_equal, at, to_sorted_rows

MISSING = object()


def with_overrides(entry: dict, overrides: dict) -> dict:
    return {
        key: value for key, value in (entry | overrides).items() if value is not MISSING
    }


def binance(**overrides) -> dict:
    return {
        "data": {
            "o": with_overrides(
                {"s": "BTCUSDT", "S": "SELL", "p": "10.5", "q": "2", "T": 17}, overrides
            )
        }
    }


def bybit(topic: object = "liquidation.BTCUSDT", **overrides) -> dict:
    fill = {
        "symbol": "BTCUSDT",
        "side": "Buy",
        "price": "10.5",
        "size": 2,
        "updatedTime": 17,
    }
    return {"topic": topic, "data": with_overrides(fill, overrides)}


def okx(*instruments: dict) -> dict:
    return {"arg": {"channel": "liquidation-orders"}, "data": list(instruments)}


def make_okx_instrument(*details: dict, name: object = "BTC-SWAP") -> dict:
    fill = {"side": "buy", "bkPx": "10.5", "sz": "2", "ts": "17"}
    return {
        "instId": name,
        "details": [with_overrides(fill, overrides) for overrides in details],
    }


def kraken(*trades: dict) -> dict:
    fill = {
        "symbol": "BTC/USD",
        "side": "sell",
        "price": 10.5,
        "qty": 2,
        "timestamp": "17",
    }
    return {
        "channel": "trade",
        "data": [with_overrides(fill, overrides) for overrides in trades],
    }


def coinbase(*trades: dict, also: tuple = ()) -> dict:
    fill = {
        "product_id": "BTC-USD",
        "side": "sell",
        "price": "10.5",
        "size": "2",
        "time": "17",
    }
    return {
        "channel": "market_trades",
        "events": [
            {"trades": [with_overrides(fill, overrides) for overrides in trades]},
            *also,
        ],
    }


OKX_FILL = ("BTC-SWAP", "buy", 10.5, 2.0, "17")
SPOT_FILL = ("BTC-USD", "SELL", 10.5, 2.0, "17")

# Maps "<venue> <scenario>" to (message, expected outcome, expected fills).
CASES = {
    "binance good": (binance(), "parsed", [("BTCUSDT", "SELL", 10.5, 2.0, "17")]),
    "binance only a symbol": (
        {"data": {"o": {"s": "X"}}},
        "parsed",
        [("X", None, 0.0, 0.0, None)],
    ),
    "binance bare infinity": (
        binance(p=math.inf),
        "parsed",
        [("BTCUSDT", "SELL", math.inf, 2.0, "17")],
    ),
    "binance null price": (binance(p=None), "rejected", []),
    "binance numeric symbol": (binance(s=7), "rejected", []),
    "binance no envelope": (binance()["data"], "rejected", []),
    "bybit good": (bybit(), "parsed", [("BTCUSDT", "Buy", 10.5, 2.0, "17")]),
    "bybit null side": (
        bybit(side=None),
        "parsed",
        [("BTCUSDT", None, 10.5, 2.0, "17")],
    ),
    "bybit missing side": (bybit(side=MISSING), "rejected", []),
    "bybit missing price": (bybit(price=MISSING), "rejected", []),
    "bybit null topic": (bybit(None), "rejected", []),
    "bybit order book": (bybit("orderbook.1.BTCUSDT"), "ignored", []),
    "bybit acknowledgement": ({"success": True}, "ignored", []),
    "okx good": (
        okx(
            make_okx_instrument({}, {}), make_okx_instrument(), make_okx_instrument({})
        ),
        "parsed",
        [OKX_FILL] * 3,
    ),
    "okx one bad amount": (
        okx(make_okx_instrument({}, {"sz": "1_000"})),
        "rejected",
        [],
    ),
    "okx no details": (okx(make_okx_instrument({}), {"instId": "X"}), "rejected", []),
    "okx stops at a missing symbol": (
        okx(
            make_okx_instrument({}),
            make_okx_instrument({}, name=None),
            make_okx_instrument({}),
        ),
        "rejected",
        [OKX_FILL],
    ),
    "okx no channel": (okx() | {"arg": {}}, "rejected", []),
    "okx other channel": (okx({}) | {"arg": {"channel": "books"}}, "ignored", []),
    "okx null event": (okx(make_okx_instrument({})) | {"event": None}, "ignored", []),
    "kraken skips bad entries": (
        kraken(
            {"price": None},
            {},
            {"qty": "abc"},
            {"symbol": MISSING},
            {"side": 1},
            {"price": MISSING},
        ),
        "parsed",
        [SPOT_FILL, ("BTC-USD", "SELL", 0.0, 2.0, "17")],
    ),
    "kraken nothing but bad entries": (kraken({"price": True}), "ignored", []),
    "kraken answer": (kraken({}) | {"method": "subscribe"}, "ignored", []),
    "kraken no object": ([1, 2], "ignored", []),
    "coinbase skips bad entries": (
        coinbase({"price": ""}, {}, also=({"trades": None},)),
        "parsed",
        [SPOT_FILL],
    ),
    "coinbase stops at a missing symbol": (
        coinbase({}, {"product_id": MISSING}, {}),
        "rejected",
        [SPOT_FILL],
    ),
    "coinbase skipping comes first": (
        coinbase({"product_id": None, "side": None}, {}),
        "parsed",
        [SPOT_FILL],
    ),
    "coinbase update that is no object": (coinbase({}, also=(None,)), "rejected", []),
    "coinbase long snapshot": (coinbase(*[{}] * 2000), "parsed", [SPOT_FILL] * 2000),
    "Kraken is no known venue": (kraken({}), "rejected", []),
}


@pytest.fixture(scope="module")
def parsed_cases(spark) -> tuple[list, list]:
    rows = [
        (msg_id, name.split()[0], at(0), json.dumps(CASES[name][0]))
        for msg_id, name in enumerate(CASES)
    ]
    parsed_df = parse_messages(
        spark.createDataFrame(rows, schemas.VENUE_MESSAGES_SCHEMA)
    )
    return to_sorted_rows(get_parse_outcomes(parsed_df)), to_sorted_rows(
        extract_trade_events(parsed_df).drop("exchange", "received_at")
    )


@pytest.mark.parametrize("name", CASES)
def test_parse_messages_returns_expected_outcome_and_fills(parsed_cases, name):
    outcomes, events = parsed_cases
    msg_id, (_, expected_outcome, expected_fills) = list(CASES).index(name), CASES[name]
    _, _, outcome, event_count, reason = outcomes[msg_id]
    assert (outcome, event_count, bool(reason)) == (
        expected_outcome,
        len(expected_fills),
        expected_outcome == "rejected",
    )
    assert [event[1:] for event in events if event[0] == msg_id] == [
        (pos, *fill) for pos, fill in enumerate(expected_fills)
    ]


def test_decode_records_enforces_field_types_and_ignores_unknown_fields(spark):
    cases = {
        b'{"symbol": "X", "price": 1, "quantity": 2.5, "timestamp": 17}': (
            "X",
            1.0,
            2.5,
            "17",
            False,
        ),
        b'{"symbol": "X", "price": "1.5", "quantity": 2, "more": {"a": 1}}': (
            "X",
            None,
            2.0,
            None,
            False,
        ),
        b'{"symbol": "}", "price": NaN, "quantity": "NaN"} ': (
            "}",
            math.nan,
            None,
            None,
            False,
        ),
        b'{"Symbol": "X", "price": -Infinity, "quantity": true}': (
            None,
            -math.inf,
            None,
            None,
            False,
        ),
    }
    valid = b'{"symbol": "X", "price": 1, "quantity": 2}'
    malformed = [
        None,
        b"",
        b"{}",
        valid[:-1],
        valid + b"x",
        valid * 2,
        b"[%s]" % valid,
        valid.replace(b"X", b"\xff"),
    ]
    cases |= dict.fromkeys(malformed, (None, None, None, None, True))
    decoded_df = decode_records(
        spark.createDataFrame([(value,) for value in cases], "record_value binary")
    )
    assert_tables_equal(
        decoded_df.drop("exchange", "side"),
        [(value, *fields) for value, fields in cases.items()],
    )
