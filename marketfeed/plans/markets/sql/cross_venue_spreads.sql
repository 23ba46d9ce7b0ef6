WITH quotes AS (
    SELECT asset, date_trunc('minute', trade_time) AS minute_start, exchange,
           last(price ORDER BY trade_time, trade_id) AS price
    FROM listed_trades
    GROUP BY ALL
)
SELECT asset, minute_start, count(*)::INT AS venue_count,
       first(exchange ORDER BY price, exchange) AS low_exchange, min(price) AS low_price,
       first(exchange ORDER BY price DESC, exchange) AS high_exchange, max(price) AS high_price,
       (max(price) / min(price) - 1) * 10000 AS spread_bps
FROM quotes
GROUP BY asset, minute_start
HAVING count(*) >= 2
