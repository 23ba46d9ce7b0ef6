WITH trades AS (
    SELECT *,
           CASE
               WHEN time_text SIMILAR TO '[0-9]{13}' THEN make_timestamp(time_text::BIGINT * 1000)::DATE::VARCHAR
               ELSE left(time_text, 10)
           END AS trade_date,
           coalesce(try_cast((price * quantity)::VARCHAR AS DECIMAL(18, 2))::DOUBLE, price * quantity) AS notional_value
    FROM message_events
)
SELECT symbol, trade_date,
       count(*) AS trade_count, round(avg(price), 4) AS avg_price, max(price) AS high_price, min(price) AS low_price,
       round(sum(quantity), 4) AS total_volume, round(sum(notional_value), 2) AS total_notional,
       count(*) FILTER (side = 'buy') AS buy_count, count(*) FILTER (side = 'sell') AS sell_count
FROM trades
WHERE trade_date IS NOT NULL AND isfinite(notional_value)
GROUP BY symbol, trade_date
