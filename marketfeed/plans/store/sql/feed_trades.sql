-- The feed's events as they are stored. Going through text rounds the shortest decimal form of a value.
WITH valued AS (
    SELECT *, price * quantity AS turnover,
           CASE
               WHEN time_text SIMILAR TO '[0-9]{13}'
                   THEN strftime(make_timestamp(time_text::BIGINT * 1000), '%Y-%m-%dT%H:%M:%S.000')
               ELSE time_text
           END AS stored_time
    FROM decoded_records
    WHERE NOT rejected
)
SELECT feed_partition, feed_offset,
       concat_ws('#', symbol, left(stored_time, 10)) AS trade_partition,
       concat_ws('#', stored_time, exchange, feed_partition || '-' || feed_offset) AS trade_id,
       exchange, symbol, side, price, quantity,
       coalesce(try_cast(turnover::VARCHAR AS DECIMAL(18, 2))::DOUBLE, turnover) AS notional_value,
       stored_time AS time_text, produced_at, valued.time_text AS sent_time
FROM valued
