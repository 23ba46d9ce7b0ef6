SELECT *
FROM trade_events e
WHERE EXISTS (
    SELECT 1
    FROM subscriptions s
    WHERE s.channel IN ('forceOrder', 'liquidation', 'liquidation-orders', 'trade', 'market_trades')
      AND s.exchange = e.exchange
      AND (s.symbol IS NULL OR if(s.exchange = 'kraken', replace(s.symbol, '/', '-'), s.symbol) = e.symbol)
)
