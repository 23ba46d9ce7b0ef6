SELECT trade_day, (row_number() OVER (PARTITION BY trade_day ORDER BY turnover DESC, trade_id))::INT AS place,
       trade_id, exchange, symbol, side, trade_time, turnover
FROM sound_trades
WHERE is_liquidation
QUALIFY place <= 20
