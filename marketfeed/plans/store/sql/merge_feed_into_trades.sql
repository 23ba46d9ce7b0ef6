WITH inserted AS (
    SELECT exchange, symbol, side, time_text, price, quantity
    FROM feed_trades
    WHERE exchange IS NOT NULL AND symbol IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
      AND (time_text SIMILAR TO '[0-9]{10}' OR (
          time_text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z?'
          AND try_cast(rtrim(time_text, 'Z') AS TIMESTAMP) IS NOT NULL
      ))
    EXCEPT
    SELECT exchange, symbol, side, time_text, price, quantity FROM typed_trades
), merged AS (
    SELECT trade_partition, false AS is_new FROM market_trades
    UNION ALL
    SELECT symbol || '#' || left(time_text, 10), true FROM inserted
)
SELECT trade_partition, count(*) FILTER (NOT is_new) AS kept_count, count(*) FILTER (is_new) AS inserted_count,
       count(*) AS trade_count
FROM merged
GROUP BY trade_partition
