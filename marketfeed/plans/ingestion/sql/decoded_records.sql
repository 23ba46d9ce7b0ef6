WITH documents AS (
    SELECT *, try(decode(record_value)) AS item, try_cast(item AS JSON) AS doc FROM trade_feed
)
SELECT *,
       doc ->> '$.exchange' AS exchange,
       doc ->> '$.symbol' AS symbol,
       doc ->> '$.side' AS side,
       try_cast(json_extract(doc, '$.price')::VARCHAR AS DOUBLE) AS price,
       try_cast(json_extract(doc, '$.quantity')::VARCHAR AS DOUBLE) AS quantity,
       doc ->> '$.timestamp' AS time_text,
       coalesce(exchange, symbol, side, time_text) IS NULL AND coalesce(price, quantity) IS NULL AS rejected
FROM documents
