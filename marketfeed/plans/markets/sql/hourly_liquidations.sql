SELECT asset, date_trunc('hour', trade_time) AS hour_start, count(*) AS liquidation_count,
       count(DISTINCT exchange)::INT AS venue_count, sum(turnover) AS total_turnover,
       coalesce(sum(turnover) FILTER (lower(trim(side)) = 'sell'), 0) AS sell_turnover,
       coalesce(sum(turnover) FILTER (lower(trim(side)) = 'buy'), 0) AS buy_turnover,
       max(turnover) AS largest_turnover
FROM listed_trades
WHERE is_liquidation
GROUP BY ALL
