WITH records AS (
    SELECT feed_partition, feed_offset,
           time_bucket(INTERVAL 30 SECONDS, make_timestamp(epoch_us(produced_at))) AS batch_start,
           symbol, exchange, sent_time AS time_text,
           CASE
               WHEN sent_time SIMILAR TO '[0-9]{13}' THEN make_timestamp(sent_time::BIGINT * 1000)
               WHEN sent_time SIMILAR TO '[0-9]{10}' THEN make_timestamp(sent_time::BIGINT * 1000000)
               WHEN sent_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{1,6}Z?'
                   THEN try_cast(left(sent_time, 19) AS TIMESTAMP)
           END AS ts,
           price, quantity, notional_value, side
    FROM feed_trades
    WHERE symbol IS NOT NULL
), framed AS (
    SELECT * EXCLUDE (side),
           lag(price, 1) OVER in_order AS price_lag_1,
           lag(price, 3) OVER in_order AS price_lag_3,
           lag(price, 5) OVER in_order AS price_lag_5,
           (price - price_lag_1) / nullif(price_lag_1, 0) AS price_change_1,
           (price - price_lag_3) / nullif(price_lag_3, 0) AS price_change_3,
           avg(price) OVER (in_order ROWS 5 PRECEDING) AS rolling_avg_5,
           avg(price) OVER (in_order ROWS 10 PRECEDING) AS rolling_avg_10,
           sum(quantity) OVER (in_order ROWS 5 PRECEDING) AS rolling_vol_5,
           stddev(if(isfinite(price), price, NULL)) OVER (in_order ROWS 5 PRECEDING) AS volatility_5,
           (CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END)::DOUBLE AS side_numeric
    FROM records
    WINDOW in_order AS (
        PARTITION BY symbol, batch_start ORDER BY ts NULLS FIRST, time_text NULLS FIRST, feed_partition, feed_offset
    )
)
SELECT * FROM framed WHERE ts IS NOT NULL AND isfinite(COLUMNS('^(price|quantity|notional|rolling|volatility)'))
