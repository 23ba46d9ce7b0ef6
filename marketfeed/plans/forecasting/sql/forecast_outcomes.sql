WITH forecasts AS (
    SELECT f.symbol, r.trade_time, c.number AS current_price, p.number AS predicted_price
    FROM price_predictions f
    JOIN time_readings r USING (time_text)
    JOIN number_readings c ON c.spelling = f.current_price
    JOIN number_readings p ON p.spelling = f.predicted_price
    WHERE isfinite(c.number) AND isfinite(p.number)
), instants AS (
    SELECT symbol, trade_time, last(price ORDER BY trade_id) AS price FROM sound_trades GROUP BY ALL
)
SELECT f.*, t.price AS actual
FROM forecasts f
ASOF JOIN instants t ON t.symbol = f.symbol AND t.trade_time <= f.trade_time + INTERVAL 5 MINUTES
WHERE t.trade_time > f.trade_time
