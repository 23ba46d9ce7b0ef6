SELECT DISTINCT event_id,
       CASE
           WHEN trade_time IS NULL THEN 'unreadable'
           WHEN length(time_text) = 13 THEN 'epoch_millis'
           WHEN length(time_text) = 10 THEN 'epoch_seconds'
           WHEN contains(time_text, '.') THEN 'iso_fraction'
           ELSE 'iso_plain'
       END AS time_form,
       trade_time AS event_time,
       epoch_ms(ts) / 1000 AS ts_seconds,
       if(time_form = 'epoch_millis', strftime(trade_time, '%Y-%m-%dT%H:%M:%S.000'), time_text) AS stored_time,
       left(stored_time, 10) AS stored_date
FROM trade_events
LEFT JOIN time_readings USING (time_text)
