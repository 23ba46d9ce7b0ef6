WITH framed AS (
    SELECT *, date_trunc('minute', trade_time) - to_minutes(unnest(range(5))) AS window_start FROM live_liquidations
)
SELECT asset, window_start, count(*) AS liquidation_count, count(DISTINCT exchange)::INT AS venue_count,
       sum(turnover) AS turnover
FROM framed
GROUP BY asset, window_start
HAVING count(DISTINCT exchange) >= 2 AND sum(turnover) >= 100000
