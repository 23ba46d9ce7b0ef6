WITH averages AS (
    SELECT trade_id, symbol, trade_time,
           avg(price) OVER (in_order ROWS 5 PRECEDING) AS rolling_avg_5,
           avg(price) OVER (in_order ROWS 10 PRECEDING) AS rolling_avg_10
    FROM sound_trades
    WINDOW in_order AS (PARTITION BY symbol ORDER BY trade_time, trade_id)
    QUALIFY row_number() OVER in_order >= 11
)
SELECT trade_id, symbol, trade_time, if(rolling_avg_5 > rolling_avg_10, 'up', 'down') AS trend,
       rolling_avg_5, rolling_avg_10
FROM averages
WHERE rolling_avg_5 / rolling_avg_10 NOT BETWEEN 0.9995 AND 1.0005
QUALIFY trend <> lag(trend) OVER (PARTITION BY symbol ORDER BY trade_time, trade_id)
