SELECT event_id, symbol, price, quantity,
       lag(price, 1) OVER in_order AS price_lag_1,
       lag(price, 3) OVER in_order AS price_lag_3,
       lag(price, 5) OVER in_order AS price_lag_5,
       (price - price_lag_1) / price_lag_1 AS price_change_1,
       (price - price_lag_3) / price_lag_3 AS price_change_3,
       avg(price) OVER (in_order ROWS 5 PRECEDING) AS rolling_avg_5,
       avg(price) OVER (in_order ROWS 10 PRECEDING) AS rolling_avg_10,
       sum(quantity) OVER (in_order ROWS 5 PRECEDING) AS rolling_vol_5,
       stddev(price) OVER (in_order ROWS 5 PRECEDING) AS volatility_5,
       (CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END)::DOUBLE AS side_numeric
FROM sound_events
WINDOW in_order AS (PARTITION BY symbol ORDER BY received_at, event_id)
QUALIFY row_number() OVER in_order > 5
