SELECT msg_id, pos, symbol AS record_key, exchange, symbol, side, price, quantity, time_text
FROM message_events
