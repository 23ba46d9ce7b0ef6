WITH orders_filled AS (
    SELECT exchange, symbol, lower(trim(side)) AS side, trade_time, count(*) AS fill_count, sum(quantity) AS quantity,
           sum(turnover) / sum(quantity) AS vwap, min(price) AS low_price, max(price) AS high_price
    FROM sound_trades
    WHERE is_spot
    GROUP BY ALL
)
SELECT *, if(side = 'buy', vwap / low_price - 1, 1 - vwap / high_price) * 10000 AS slippage_bps
FROM orders_filled
WHERE side IN ('buy', 'sell') AND low_price < high_price
