SELECT *, row_number() OVER (ORDER BY trade_id) AS row_no, count(*) OVER () AS result_count
FROM market_trades
WHERE trade_partition = 'BTC-USD#2026-03-03'
