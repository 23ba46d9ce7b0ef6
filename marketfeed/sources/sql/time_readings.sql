-- The instant that each time text of the trades, events and forecasts names.
SELECT time_text,
       CASE
           WHEN time_text SIMILAR TO '[0-9]{13}' THEN make_timestamp(time_text::BIGINT * 1000)
           WHEN time_text SIMILAR TO '[0-9]{10}' THEN make_timestamp(time_text::BIGINT * 1000000)
           WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z?'
               THEN try_cast(rtrim(time_text, 'Z') AS TIMESTAMP)
       END AS trade_time,
       if(contains(time_text, 'T'), date_trunc('second', trade_time), trade_time) AS ts
FROM (
    SELECT time_text FROM market_trades
    UNION SELECT time_text FROM trade_events
    UNION SELECT time_text FROM price_predictions
)
