SELECT *
FROM (SELECT trade_id, symbol, exchange, side, price, quantity, notional_value, time_text FROM typed_trades)
WHERE COLUMNS(*) IS NOT NULL
