SELECT event_id, asset, exchange, trade_time, turnover
FROM sound_events
JOIN listings USING (exchange, symbol)
WHERE exchange IN ('Binance', 'bybit', 'okx')
