WITH volumes AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTES, trade_time) AS interval_start,
           coalesce(sum(quantity) FILTER (lower(trim(side)) = 'buy'), 0) AS buy_volume,
           coalesce(sum(quantity) FILTER (lower(trim(side)) = 'sell'), 0) AS sell_volume
    FROM sound_trades
    WHERE is_spot AND lower(trim(side)) IN ('buy', 'sell')
    GROUP BY ALL
)
SELECT *, buy_volume / (buy_volume + sell_volume) AS buy_share,
       sum(buy_volume) OVER day_so_far / sum(buy_volume + sell_volume) OVER day_so_far AS day_buy_share
FROM volumes
WINDOW day_so_far AS (PARTITION BY symbol, interval_start::DATE ORDER BY interval_start)
