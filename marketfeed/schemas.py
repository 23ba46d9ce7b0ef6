"""DDL schema strings for the tables that the jobs read and write."""

import re

VENUE_MESSAGES_SCHEMA = (
    "msg_id bigint, venue string, received_at timestamp, payload string"
)

TRADE_FEED_SCHEMA = "feed_offset bigint, feed_partition int, produced_at timestamp, record_key binary, record_value binary"

# The canonical trade event that every venue's messages are normalized to.
EVENT_SCHEMA = "exchange string, symbol string, side string, price double, quantity double, time_text string"

TRADE_EVENTS_SCHEMA = f"event_id bigint, {EVENT_SCHEMA}, received_at timestamp"

# The history tables store every value as a string, including malformed numbers and timestamps.
MARKET_TRADES_SCHEMA = (
    "trade_id string, trade_partition string, exchange string, symbol string, side string, "
    "price string, quantity string, notional_value string, time_text string"
)

PRICE_PREDICTIONS_SCHEMA = (
    "symbol string, predicted_at string, current_price string, predicted_price string, "
    "predicted_in_minutes string, exchange string, time_text string"
)

INSTRUMENTS_SCHEMA = "instrument_id bigint, exchange string, symbol string, asset string, quote_currency string"

SUBSCRIPTIONS_SCHEMA = (
    "subscription_id bigint, exchange string, channel string, symbol string"
)

TABLE_SCHEMAS = {
    "venue_messages": VENUE_MESSAGES_SCHEMA,
    "trade_feed": TRADE_FEED_SCHEMA,
    "trade_events": TRADE_EVENTS_SCHEMA,
    "market_trades": MARKET_TRADES_SCHEMA,
    "price_predictions": PRICE_PREDICTIONS_SCHEMA,
    "instruments": INSTRUMENTS_SCHEMA,
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
}


def column_names(schema: str) -> list[str]:
    """Return the top-level column names of a DDL schema, excluding nested struct fields."""
    return [column.split()[0] for column in re.sub("<.*?>", "", schema).split(",")]
