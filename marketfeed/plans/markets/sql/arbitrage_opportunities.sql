WITH paired AS (
    SELECT t.trade_id, t.symbol, t.exchange, t.trade_time, t.price, o.trade_id AS other_trade_id,
           o.price AS other_price, (t.price / o.price - 1) * 10000 AS gap_bps,
           if(t.price < o.price, t.exchange, o.exchange) AS buy_exchange
    FROM sound_trades t
    JOIN sound_trades o ON o.symbol = t.symbol AND o.exchange <> t.exchange
        AND o.trade_time BETWEEN t.trade_time - INTERVAL 5 SECONDS AND t.trade_time
    WHERE t.is_spot AND o.is_spot
    QUALIFY row_number() OVER (PARTITION BY t.trade_id ORDER BY o.trade_time DESC, o.trade_id DESC) = 1
)
SELECT * FROM paired WHERE abs(gap_bps) >= 10
