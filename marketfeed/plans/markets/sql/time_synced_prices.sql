WITH nearby AS (
    SELECT *, date_trunc('minute', trade_time) + to_minutes(unnest(range(6))) AS grid_time
    FROM listed_trades
    WHERE is_liquidation OR is_spot
), quotes AS (
    SELECT asset, grid_time, exchange, last(price ORDER BY trade_time, trade_id) AS price
    FROM nearby
    WHERE trade_time <= grid_time AND trade_time > grid_time - INTERVAL 5 MINUTES
    GROUP BY ALL
)
SELECT asset, grid_time,
       max(price) FILTER (exchange = 'Binance') AS binance_price,
       max(price) FILTER (exchange = 'bybit') AS bybit_price,
       max(price) FILTER (exchange = 'okx') AS okx_price,
       max(price) FILTER (exchange = 'kraken') AS kraken_price,
       max(price) FILTER (exchange = 'coinbase') AS coinbase_price,
       count(*)::INT AS venue_count
FROM quotes
GROUP BY ALL
