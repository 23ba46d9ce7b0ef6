WITH closes AS (
    SELECT asset, date_trunc('hour', trade_time) AS hour_start, last(price ORDER BY trade_time, trade_id) AS price
    FROM listed_trades
    WHERE is_spot
    GROUP BY ALL
), changes AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY asset ORDER BY hour_start)) AS change
    FROM closes
    QUALIFY change IS NOT NULL
)
SELECT a.asset AS asset_a, b.asset AS asset_b, count(*) AS hour_count,
       if(min(a.change) < max(a.change) AND min(b.change) < max(b.change), corr(a.change, b.change), NULL)
           AS correlation
FROM changes a
JOIN changes b ON a.hour_start = b.hour_start AND a.asset < b.asset
GROUP BY a.asset, b.asset
HAVING count(*) >= 5
