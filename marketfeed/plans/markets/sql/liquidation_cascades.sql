WITH marked AS (
    SELECT *, trade_time > lag(trade_time) OVER in_order + INTERVAL 30 SECONDS AS starts_run
    FROM listed_trades
    WHERE is_liquidation
    WINDOW in_order AS (PARTITION BY asset ORDER BY trade_time, trade_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY asset ORDER BY trade_time, trade_id) AS run FROM marked
)
SELECT asset, min(trade_time) AS start_time, max(trade_time) AS end_time, count(*) AS liquidation_count,
       count(DISTINCT exchange)::INT AS venue_count, first(exchange ORDER BY trade_time, trade_id) AS first_exchange,
       sum(turnover) AS turnover,
       last(price ORDER BY trade_time, trade_id) / first(price ORDER BY trade_time, trade_id) - 1 AS price_move
FROM numbered
GROUP BY asset, run
HAVING count(*) >= 5
