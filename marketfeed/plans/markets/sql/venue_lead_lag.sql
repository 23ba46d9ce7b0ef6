WITH closes AS (
    SELECT symbol, exchange, floor(epoch(trade_time) / 10)::BIGINT AS slot,
           last(price ORDER BY trade_time, trade_id) AS price
    FROM sound_trades
    WHERE is_spot
    GROUP BY ALL
), changes AS (
    SELECT c.symbol, c.exchange, c.slot, ln(c.price / p.price) AS change
    FROM closes c
    JOIN closes p ON p.symbol = c.symbol AND p.exchange = c.exchange AND p.slot = c.slot - 1
)
SELECT a.symbol, (a.steps * 10)::INT AS lag_seconds, count(*) AS pair_count,
       if(min(a.change) < max(a.change) AND min(b.change) < max(b.change), corr(a.change, b.change), NULL)
           AS correlation,
       avg(((a.change > 0 AND b.change > 0) OR (a.change < 0 AND b.change < 0))::INT) AS agree_share
FROM (SELECT *, unnest(range(-6, 7)) AS steps FROM changes WHERE exchange = 'coinbase') a
JOIN changes b ON b.exchange = 'kraken' AND b.symbol = a.symbol AND b.slot = a.slot + a.steps
GROUP BY a.symbol, a.steps
HAVING count(*) >= 3
