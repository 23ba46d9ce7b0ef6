WITH minutes AS (
    SELECT exchange, symbol, trade_day, date_trunc('minute', trade_time) AS minute_start,
           last(price ORDER BY trade_time, trade_id) AS close_price, sum(turnover) AS turnover
    FROM sound_trades
    WHERE is_spot
    GROUP BY ALL
), moves AS (
    SELECT *, abs(close_price / lag(close_price) OVER in_order - 1) * 10000 AS move_bps
    FROM minutes
    WINDOW in_order AS (PARTITION BY exchange, symbol, trade_day ORDER BY minute_start)
)
SELECT exchange, symbol, trade_day, count(*) AS minute_count, sum(turnover) AS turnover,
       avg(move_bps / turnover) * 1000 AS illiquidity
FROM moves
GROUP BY ALL
HAVING count(*) > 1
