WITH falls AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY trade_time, trade_id) AS peak_price FROM sound_trades
), deepest AS (
    SELECT *, 1 - price / peak_price AS drawdown
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, trade_time, trade_id) = 1
)
SELECT d.symbol, d.drawdown, d.peak_price, min(p.trade_time) AS peak_time, d.price AS trough_price,
       d.trade_time AS trough_time
FROM deepest d
JOIN sound_trades p ON p.symbol = d.symbol AND p.price = d.peak_price
GROUP BY ALL
