SELECT DISTINCT * FROM trade_events
