SELECT t.*, i.asset
FROM sound_trades t
JOIN listings i USING (exchange, symbol)
