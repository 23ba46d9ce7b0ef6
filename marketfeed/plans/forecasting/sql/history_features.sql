WITH framed AS (
    SELECT trade_id, symbol, ts, price, quantity, notional_value,
           lag(price, 1) OVER in_order AS price_lag_1,
           lag(price, 3) OVER in_order AS price_lag_3,
           lag(price, 5) OVER in_order AS price_lag_5,
           (price - price_lag_1) / nullif(price_lag_1, 0) AS price_change_1,
           (price - price_lag_3) / nullif(price_lag_3, 0) AS price_change_3,
           avg(price) OVER (in_order ROWS 5 PRECEDING) AS rolling_avg_5,
           avg(price) OVER (in_order ROWS 10 PRECEDING) AS rolling_avg_10,
           sum(quantity) OVER (in_order ROWS 5 PRECEDING) AS rolling_vol_5,
           stddev(if(isfinite(price), price, NULL)) OVER (in_order ROWS 5 PRECEDING) AS volatility_5,
           (CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END)::DOUBLE AS side_numeric,
           lead(price, 5) OVER in_order AS label,
           lead(ts, 5) OVER in_order AS label_ts
    FROM clean_stored_trades
    JOIN time_readings USING (time_text)
    WHERE ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY symbol ORDER BY ts, trade_id)
)
SELECT * FROM framed WHERE isfinite(COLUMNS(* EXCLUDE (trade_id, symbol, ts, label, label_ts)))
