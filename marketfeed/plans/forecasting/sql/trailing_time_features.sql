SELECT trade_id, symbol, trade_time, count(*) OVER recent AS trade_count, sum(quantity) OVER recent AS volume,
       sum(turnover) OVER recent / volume AS vwap,
       max(price) OVER recent AS high_price, min(price) OVER recent AS low_price
FROM sound_trades
WINDOW recent AS (PARTITION BY symbol ORDER BY trade_time RANGE INTERVAL 5 MINUTES PRECEDING)
