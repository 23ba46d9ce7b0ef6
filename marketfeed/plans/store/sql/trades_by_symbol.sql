SELECT *, count(*) OVER () AS result_count
FROM market_trades
WHERE symbol = 'BTC-USD'
