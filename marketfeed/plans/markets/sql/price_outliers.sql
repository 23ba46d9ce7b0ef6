WITH centred AS (
    SELECT trade_id, symbol, date_trunc('hour', trade_time) AS hour_start, price,
           quantile_disc(price, 0.5) OVER (PARTITION BY symbol, hour_start) AS median_price
    FROM sound_trades
    QUALIFY count(*) OVER (PARTITION BY symbol, hour_start) >= 5
), spread AS (
    SELECT *, quantile_disc(abs(price - median_price), 0.5) OVER (PARTITION BY symbol, hour_start) AS mad FROM centred
)
SELECT *, 0.6745 * (price - median_price) / mad AS score
FROM spread
WHERE mad > 0 AND abs(score) > 3.5
