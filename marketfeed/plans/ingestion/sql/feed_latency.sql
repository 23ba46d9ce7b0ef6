WITH delays AS (
    SELECT DISTINCT event_id, exchange,
           date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
           epoch_us(received_at) - epoch_us(trade_time) AS delay
    FROM trade_events
    JOIN time_readings USING (time_text)
    WHERE exchange IS NOT NULL AND trade_time IS NOT NULL
)
SELECT exchange, hour_start, count(*) AS event_count,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay,
       count(*) FILTER (delay > 60000000) AS late_count,
       count(*) FILTER (delay < 0) AS early_count
FROM delays
GROUP BY exchange, hour_start
