WITH daily AS (
    SELECT trade_day, asset, exchange, count(*) AS trade_count, sum(turnover) AS turnover
    FROM listed_trades
    GROUP BY ALL
)
SELECT *,
       turnover / sum(turnover) OVER (PARTITION BY trade_day, asset) AS asset_share,
       turnover / sum(turnover) OVER (PARTITION BY trade_day) AS market_share
FROM daily
