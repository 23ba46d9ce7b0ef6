WITH closes AS (
    SELECT symbol, trade_day, date_trunc('minute', trade_time) AS minute_start,
           last(price ORDER BY trade_time, trade_id) AS price
    FROM sound_trades
    WHERE is_spot
    GROUP BY ALL
), changes AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, trade_day ORDER BY minute_start)) AS change FROM closes
)
SELECT symbol, trade_day, count(*) AS return_count, sqrt(sum(change ** 2)) AS volatility,
       sqrt(sum(least(change, 0) ** 2)) AS downside_volatility
FROM changes
WHERE change IS NOT NULL
GROUP BY ALL
