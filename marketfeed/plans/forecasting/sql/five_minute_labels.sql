WITH instants AS (
    SELECT symbol, trade_time, first(price ORDER BY trade_id) AS price FROM sound_trades GROUP BY ALL
)
SELECT t.trade_id, t.symbol, t.trade_time, t.price, l.trade_time AS label_time, l.price AS label_price,
       l.price / t.price - 1 AS label_return
FROM sound_trades t
ASOF LEFT JOIN instants l ON l.symbol = t.symbol AND l.trade_time >= t.trade_time + INTERVAL 5 MINUTES
