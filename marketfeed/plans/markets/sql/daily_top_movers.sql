WITH daily AS (
    SELECT trade_day, symbol, first(price ORDER BY trade_time, trade_id) AS open_price,
           last(price ORDER BY trade_time, trade_id) AS close_price, close_price / open_price - 1 AS day_return
    FROM sound_trades
    WHERE is_spot
    GROUP BY trade_day, symbol
)
SELECT trade_day, if(day_return > 0, 'gainer', 'loser') AS direction,
       (row_number() OVER (PARTITION BY trade_day, direction ORDER BY abs(day_return) DESC, symbol))::INT AS place,
       symbol, open_price, close_price, day_return
FROM daily
WHERE day_return <> 0
QUALIFY place <= 10
