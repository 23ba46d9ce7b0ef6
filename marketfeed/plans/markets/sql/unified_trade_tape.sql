SELECT trade_id, asset, exchange, if(is_liquidation, 'liquidation', 'trade') AS kind,
       if(lower(trim(side)) IN ('buy', 'sell'), lower(trim(side)), NULL) AS side,
       trade_time, price, quantity,
       row_number() OVER in_order AS seq, sum(turnover) OVER in_order AS running_turnover
FROM listed_trades
WINDOW in_order AS (PARTITION BY asset ORDER BY trade_time, trade_id)
