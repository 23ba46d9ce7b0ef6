SELECT symbol, resolution, date_trunc(resolution, trade_time)::TIMESTAMP AS candle_start,
       first(price ORDER BY trade_time, trade_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time, trade_id) AS close_price,
       sum(quantity) AS volume, sum(turnover) / sum(quantity) AS vwap, count(*) AS trade_count
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS resolution FROM sound_trades)
GROUP BY ALL
