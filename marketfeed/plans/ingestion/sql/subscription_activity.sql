WITH requests AS (
    SELECT * REPLACE (if(exchange = 'kraken', replace(symbol, '/', '-'), symbol) AS symbol)
    FROM subscriptions
    WHERE channel IN ('forceOrder', 'liquidation', 'liquidation-orders', 'trade', 'market_trades')
)
SELECT r.*, count(event_id) AS delivery_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM requests r
LEFT JOIN trade_events e ON r.exchange = e.exchange AND (r.symbol IS NULL OR r.symbol = e.symbol)
GROUP BY ALL
