WITH spot AS (
    SELECT asset, trade_time, last(price ORDER BY trade_id) AS price FROM listed_trades WHERE is_spot GROUP BY ALL
)
SELECT l.trade_id, l.asset, l.trade_time, l.turnover,
       if(b.trade_time >= l.trade_time - INTERVAL 60 SECONDS, b.price, NULL) AS price_before,
       if(a.trade_time > l.trade_time, a.price, NULL) AS price_after,
       (price_after / price_before - 1) * 10000 AS impact_bps
FROM listed_trades l
ASOF LEFT JOIN spot b ON b.asset = l.asset AND b.trade_time <= l.trade_time
ASOF LEFT JOIN spot a ON a.asset = l.asset AND a.trade_time <= l.trade_time + INTERVAL 60 SECONDS
WHERE l.is_liquidation
