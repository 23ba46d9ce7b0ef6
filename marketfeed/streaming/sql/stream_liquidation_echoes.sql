SELECT l.event_id, l.asset, l.exchange, l.trade_time, e.event_id AS echo_event_id, e.exchange AS echo_exchange,
       epoch_us(e.trade_time) - epoch_us(l.trade_time) AS delay_micros
FROM live_liquidations l
LEFT JOIN live_liquidations e ON e.asset = l.asset AND e.exchange <> l.exchange
    AND e.trade_time > l.trade_time AND e.trade_time <= l.trade_time + INTERVAL 10 SECONDS
QUALIFY row_number() OVER (PARTITION BY l.event_id ORDER BY e.trade_time, e.event_id) = 1
