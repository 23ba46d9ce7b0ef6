WITH signals AS (
    SELECT symbol, trade_time::DATE AS trade_day,
           if(predicted_price > current_price, 1, -1) * (actual / current_price - 1) AS gain
    FROM forecast_outcomes
    WHERE current_price > 0 AND predicted_price <> current_price
)
SELECT symbol, trade_day, count(*) AS signal_count, count(*) FILTER (gain > 0) AS hit_count,
       count(*) FILTER (gain < 0) AS miss_count, sum(gain) AS total_gain,
       sum(sum(gain)) OVER (PARTITION BY symbol ORDER BY trade_day) AS running_gain
FROM signals
GROUP BY symbol, trade_day
