SELECT *, count(*) OVER () AS result_count
FROM (SELECT * FROM market_trades ORDER BY trade_id LIMIT 1000)
