SELECT min(trade_id) AS trade_id, * EXCLUDE (trade_id), count(*) AS copies
FROM market_trades
GROUP BY ALL
