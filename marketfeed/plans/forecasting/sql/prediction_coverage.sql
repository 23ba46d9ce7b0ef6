WITH scored AS (
    SELECT DISTINCT symbol, exchange, date_trunc('second', trade_time) AS moment
    FROM price_predictions
    JOIN time_readings USING (time_text)
)
SELECT t.symbol, t.trade_day, count(*) AS trade_count, count(s.moment) AS scored_count,
       count(s.moment) / count(*) AS coverage
FROM sound_trades t
LEFT JOIN scored s ON s.symbol = t.symbol AND s.exchange = t.exchange AND s.moment = date_trunc('second', t.trade_time)
GROUP BY t.symbol, t.trade_day
