SELECT exchange, symbol, event_id, trade_time, price, lead(price) OVER newest_first AS previous_price
FROM sound_events
WINDOW newest_first AS (PARTITION BY exchange, symbol ORDER BY trade_time DESC, event_id DESC)
QUALIFY row_number() OVER newest_first = 1
