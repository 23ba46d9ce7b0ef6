SELECT exchange, symbol, date_trunc('minute', trade_time) AS minute_start,
       first(price ORDER BY trade_time, event_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time, event_id) AS close_price,
       sum(quantity) AS volume, sum(turnover) / sum(quantity) AS vwap, count(*) AS trade_count
FROM sound_events
GROUP BY ALL
