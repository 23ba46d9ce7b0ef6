WITH points AS (
    SELECT trade_id, symbol, ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY trade_time, trade_id)) AS x,
           ln(quantity) AS y
    FROM sound_trades
    QUALIFY x IS NOT NULL
), standardized AS (
    SELECT *, (x - avg(x) OVER own) / stddev(x) OVER own AS u, (y - avg(y) OVER own) / stddev(y) OVER own AS v,
           corr(x, y) OVER own AS r
    FROM points
    WINDOW own AS (PARTITION BY symbol)
    QUALIFY count(*) OVER own >= 30 AND min(x) OVER own < max(x) OVER own AND min(y) OVER own < max(y) OVER own
)
SELECT trade_id, symbol, x AS log_return, y AS log_quantity,
       (u * u - 2 * r * u * v + v * v) / (1 - r * r) AS score, score > 13.8 AS is_anomaly
FROM standardized
WHERE r * r <= 0.999999
