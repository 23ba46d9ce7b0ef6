SELECT exchange, symbol, side, price, quantity, time_text,
       max(copies) AS fill_count, count(*) AS message_count, min(received_at) AS first_received_at
FROM (SELECT * EXCLUDE (pos), count(*) AS copies FROM message_events GROUP BY ALL)
JOIN venue_messages USING (msg_id)
GROUP BY ALL
