SELECT * FROM market_trades
